"""Pack documents into token windows that each hold the sources in target proportions.

Every source has a queue of tokens: its documents, in stored order. Deficit round-robin visits the
queues in turn. A visit adds the source's share of one window to its deficit, the queue sends as
many packets of tokens as the deficit covers, and the remainder carries over to the next round. The
output stream is split into windows, so all windows but the last are full. When a queue is
exhausted, its share is redistributed among the others.

Packets have a fixed size, so a queue's deficit can be computed from the round number. Each task can
therefore resume the global schedule exactly at its own documents, and only token counts are
shuffled, not tokens.

When there are very many sources, the smallest are interleaved packet by packet into one queue, each
spread evenly across it. This preserves their proportions too, but requires shuffling their tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    floor,
    sort_array,
    xxhash64,
)
from tokenizers import Tokenizer

from seriesmart.llm.arrays import range_indices, concat_ranges, runs, item_lengths
from seriesmart.llm.batches import (
    Batches,
    to_binary_array,
    get_bucket_count,
    iter_chunks,
    map_batches,
    store,
    unpack_column,
    to_utf8_bytes,
)
from seriesmart.llm.tokens import TokenEncoder

WINDOW_TOKENS = 4096
PACKET_TOKENS = 16
MAX_QUEUES = 256

# Deficits are fixed-point integers in units of 1 / PACKET_COST of a packet.
PACKET_COST = 1 << 18

# A span is ``size`` tokens from ``start`` in a document, at offset ``place`` in the queue ``line``.
_SPANS_SCHEMA = (
    "doc_id long, source string, line string, start long, doc_tokens long,"
    " place long, size long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)


class DeficitRoundRobin:
    """A deficit round-robin schedule over queues of ``totals`` tokens, resumable at any round.

    A *phase* lasts until a queue is exhausted. Each phase records its first round and every queue's
    quantum and cumulative credit. Zero-weight queues wait until all others are exhausted.
    """

    def __init__(
        self, totals: np.ndarray, weights: np.ndarray, window: int, packet: int
    ):
        self.totals, self.packet = totals, packet
        required_credit = -(-totals // packet) * PACKET_COST
        phases = []
        first_round = 0
        credit = np.zeros_like(totals)
        while (is_active := credit < required_credit).any():
            shares = (
                weights * is_active
                if (weights * is_active).any()
                else totals * is_active
            )
            packets_per_round = shares / shares.sum() * window / packet
            quanta = np.ceil(packets_per_round * PACKET_COST).astype(np.int64)
            phases.append((first_round, credit, quanta))
            num_rounds = (
                -((credit - required_credit)[quanta > 0] // quanta[quanta > 0])
            ).min()
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quanta
        phases.append((first_round, credit, np.zeros_like(totals)))
        self.first_rounds, self.earned, self.quanta = map(np.array, zip(*phases))

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens each queue has sent before each of ``rounds``, one row per round."""
        phase = np.searchsorted(self.first_rounds, rounds, "right") - 1
        elapsed_rounds = rounds - self.first_rounds[phase]
        credit = self.earned[phase] + elapsed_rounds[:, None] * self.quanta[phase]
        return np.minimum(credit // PACKET_COST * self.packet, self.totals)

    def positions(self, queue: int, packet_indices: np.ndarray) -> np.ndarray:
        """Return the start offsets of a queue's packets in the global output stream."""
        required_credit = (packet_indices + 1) * PACKET_COST
        phase = np.searchsorted(self.earned[:, queue], required_credit) - 1
        elapsed_rounds = (
            required_credit - 1 - self.earned[phase, queue]
        ) // self.quanta[phase, queue]
        rounds = self.first_rounds[phase] + elapsed_rounds
        run_starts, run_lengths = runs(rounds)
        sent_by_earlier_queues = self.sent_before(rounds[run_starts] + 1)[
            :, :queue
        ].sum(axis=1)
        sent_by_later_queues = self.sent_before(rounds[run_starts])[:, queue + 1 :].sum(
            axis=1
        )
        return (
            np.repeat(sent_by_earlier_queues + sent_by_later_queues, run_lengths)
            + packet_indices * self.packet
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    weights: Mapping[str | None, float] | None = None,
    window: int = WINDOW_TOKENS,
    packet: int = PACKET_TOKENS,
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``, ``source``) into pieces and assign them to windows.

    Each document is encoded with ``tokenizer_json`` and terminated by ``end_id``; a null text yields
    only ``end_id``. Returns one row per piece: ``doc_id``, ``source``, its ``start`` and ``length``
    within the ``doc_tokens``, its ``sequence_id`` and ``offset``, and its ``ids`` as little-endian
    unsigned 32-bit integers.

    ``weights`` are the target proportions; unlisted sources come last, so every token is packed
    exactly once. By default each window matches the corpus proportions, for any number of sources.
    Null is treated as a regular source. Duplicate rows and rows with a null id are all packed.
    """
    if min(window, packet) < 1 or not all(
        0 <= w < np.inf for w in (weights or {}).values()
    ):
        raise ValueError(
            "window and packet must be positive, and weights finite and not negative"
        )
    source = col("source").cast("string")
    texts_df = docs.select(
        col("doc_id").cast("long"), source, to_utf8_bytes("text").alias("text")
    )
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    typecode = "H" if max_token_id < 1 << 16 else "I"
    tokenizer_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": tokenizer_json}
    )
    enqueue = partial(
        _tokenize_and_enqueue,
        kit=tokenizer_state,
        end_id=end_id,
        listed=set(weights or ()),
        code=typecode,
    )
    queued_df = store(map_batches(texts_df, enqueue, f"{_SPANS_SCHEMA}, block long"))

    # One row per task and queue, regardless of how skewed the sources are.
    blocks_df = queued_df.groupBy("block", "line").agg(F.sum("size").alias("tokens"))
    running_total = F.sum("tokens").over(Window.partitionBy("line").orderBy("block"))
    total = F.sum("tokens").over(Window.partitionBy("line"))
    blocks_df = store(
        blocks_df.withColumns(
            {"earlier": running_total - col("tokens"), "total": total}
        )
    )
    queue_offset = col("earlier") + col("place")
    spans_df = queued_df.join(blocks_df.drop("tokens"), ["block", "line"]).withColumn(
        "place", queue_offset
    )

    totals_df = blocks_df.filter("earlier = 0").select("line", "total")
    top_queues_df = (
        totals_df
        if weights
        else totals_df.orderBy(desc("total"), "line").limit(MAX_QUEUES)
    )
    queue_tokens, corpus_tokens = (
        dict(top_queues_df.collect()),
        totals_df.agg(F.sum("total")).first()[0] or 0,
    )
    if sum(queue_tokens.values()) < corpus_tokens:
        # Many queues with a quantum below one packet would all be missing from the first windows.
        queue_tokens = {
            name: n
            for name, n in queue_tokens.items()
            if n * window >= corpus_tokens * packet
        }
    queue_names = list(map(_queue_name, weights) if weights else queue_tokens)
    totals = np.array(
        [*(queue_tokens.get(name, 0) for name in queue_names), 0], np.int64
    )
    totals[-1] = corpus_tokens - totals.sum()
    shares = np.array([*weights.values(), 0], float) if weights else totals
    scheduler = DeficitRoundRobin(totals, shares, window, packet)

    if totals[-1] and not weights:
        has_queue = col("line").isin(queue_names)
        merged_df = _merge_queues(spans_df.filter(~has_queue), packet, typecode)
        spans_df = spans_df.filter(has_queue).select(merged_df.columns).union(merged_df)
    split = partial(
        _split_into_pieces,
        robin=scheduler,
        lines=queue_names,
        window=window,
        code=typecode,
    )
    return map_batches(spans_df, split, _PIECES_SCHEMA)


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per window: ``sequence_id``, concatenated ``ids``, and the piece ``offsets``."""
    return pieces_df.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list("offset")).alias("offsets"),
    )


def _queue_name(source: str | None) -> str:
    """Return the name of a source's queue, which is never null or empty."""
    return "null" if source is None else f"={source}"


def _tokenize_and_enqueue(
    batches: Batches, kit: Broadcast, end_id: int, listed: set, code: str
) -> Batches:
    """Tokenize each document and assign its offset within this task's block of its queue.

    If any sources are ``listed``, all other sources share one queue.
    """
    # Workers reuse a broadcast across tasks, so storing the encoder in it preserves its word cache.
    if "encoder" not in kit.value:
        kit.value["encoder"] = TokenEncoder(kit.value["vocabulary"], code)
    encoder = kit.value["encoder"]
    end_token = np.array([end_id], f"<{code}").tobytes()
    queue_sizes: Counter[str] = Counter()
    for batch in batches:
        for chunk in iter_chunks(batch, "text"):
            ids = [
                encoder.encode(text) + end_token for text in chunk["text"].to_pylist()
            ]
            sources = chunk["source"].to_pylist()
            queue_names = [
                "" if listed and name not in listed else _queue_name(name)
                for name in sources
            ]
            sizes = item_lengths(ids) // len(end_token)
            offsets = []
            for queue_name, size in zip(queue_names, sizes.tolist()):
                offsets.append(queue_sizes[queue_name])
                queue_sizes[queue_name] += size
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "source": chunk["source"],
                    "line": queue_names,
                    "start": np.zeros_like(sizes),
                    "doc_tokens": sizes,
                    "place": offsets,
                    "size": sizes,
                    "ids": ids,
                    "block": np.full(len(chunk), TaskContext.get().partitionId()),
                }
            )


def _merge_queues(spans_df: DataFrame, packet: int, code: str) -> DataFrame:
    """Interleave all queues into one, ordering packets by relative position in their own queue."""
    # Add deterministic per-queue jitter, or all short queues would be scheduled at the same point.
    spans_df = spans_df.withColumn("phase", xxhash64("line") / 2.0**64 + 0.5)
    split = partial(_split_into_packets, packet=packet, code=code)
    packets_df = map_batches(spans_df, split, f"{_SPANS_SCHEMA}, due double")
    packets_df = store(
        packets_df.withColumn("stretch", floor(col("due") * get_bucket_count(spans_df)))
    )

    bucket_sizes_df = packets_df.groupBy("stretch").agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(Window.orderBy("stretch")) - col("size")
    bucket_offsets_df = broadcast(
        bucket_sizes_df.select("stretch", bucket_offset.alias("earlier"))
    )
    running_total = F.sum("size").over(
        Window.partitionBy("stretch").orderBy("due", "line", "place")
    )
    queue_offset = col("earlier") + running_total - col("size")
    merged_df = packets_df.join(bucket_offsets_df, "stretch").withColumn(
        "place", queue_offset
    )
    return merged_df.drop("stretch", "due", "earlier")


def _split_into_packets(batches: Batches, packet: int, code: str) -> Batches:
    for batch in batches:
        for chunk in iter_chunks(batch, "ids"):
            span_offsets = chunk["place"].to_numpy()
            span_idx, queue_offset, size = _split_at_multiples(
                span_offsets, chunk["size"].to_numpy(), packet
            )
            jitter = chunk["phase"].to_numpy()[span_idx]
            total = chunk["total"].to_numpy()[span_idx]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(span_idx),
                    "source": chunk["source"].take(span_idx),
                    "line": chunk["line"].take(span_idx),
                    "start": queue_offset - span_offsets[span_idx],
                    "doc_tokens": chunk["doc_tokens"].take(span_idx),
                    "place": queue_offset,
                    "size": size,
                    "ids": to_binary_array(
                        unpack_column(chunk["ids"], f"<{code}"), size
                    ),
                    "due": (queue_offset + jitter * size) / total,
                }
            )


def _split_into_pieces(
    batches: Batches, robin: DeficitRoundRobin, lines: list[str], window: int, code: str
) -> Batches:
    """Split spans wherever the schedule switches to another queue, and at window boundaries."""
    queue_names = pa.array(lines, pa.string())
    for batch in batches:
        for chunk in iter_chunks(batch, "ids"):
            span_offsets = chunk["place"].to_numpy()
            span_idx, queue_offset, length = _split_at_multiples(
                span_offsets, chunk["size"].to_numpy(), robin.packet
            )
            packet_idx, position = np.divmod(queue_offset, robin.packet)
            span_queues = pc.index_in(chunk["line"], queue_names).fill_null(len(lines))
            packet_queues = span_queues.to_numpy()[span_idx]
            for queue in span_queues.unique().to_pylist():
                indices = np.flatnonzero(packet_queues == queue)
                position[indices] += robin.positions(queue, packet_idx[indices])

            run_starts, _ = runs(span_idx, position - queue_offset)
            span_idx = span_idx[run_starts]
            shift = (position - queue_offset)[run_starts]
            run_idx, position, length = _split_at_multiples(
                position[run_starts], np.add.reduceat(length, run_starts), window
            )
            span_idx = span_idx[run_idx]
            ids = unpack_column(chunk["ids"], f"<{code}").astype("<u4")
            doc_offsets = span_offsets - chunk["start"].to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(span_idx),
                    "source": chunk["source"].take(span_idx),
                    "start": position - shift[run_idx] - doc_offsets[span_idx],
                    "length": length,
                    "doc_tokens": chunk["doc_tokens"].take(span_idx),
                    "sequence_id": position // window,
                    "offset": position % window,
                    "ids": to_binary_array(ids, length),
                }
            )


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, ...]:
    """Split spans at every multiple of ``step``; return each part's span index, start and length."""
    stops = starts + lengths
    counts = (stops - 1) // step - starts // step + 1
    span_idx = range_indices(counts)
    boundary = concat_ranges(starts // step, counts) * step
    start = np.maximum(boundary, starts[span_idx])
    return span_idx, start, np.minimum(boundary + step, stops[span_idx]) - start
