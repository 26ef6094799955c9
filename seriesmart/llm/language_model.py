"""Train a context-mixing language model on a whole corpus, and score texts in bits per byte.

Training counts every n-gram of every text and aggregates the counts by context. No context is
pruned: those of up to two bytes are few enough to broadcast, and the longer ones are stored in
shards. Each task then trains a mixer online on its shards, and the mixers are averaged.

Scoring looks up the costs of frequent n-grams in a broadcast cache, and joins all other n-grams to
their shards. It does not update the model, so a text's score is independent of other scored texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct, zeroifnull

from seriesmart.llm.arrays import (
    GOLDEN,
    mix64,
    range_indices,
    start_offsets,
    sum_by_key,
)
from seriesmart.llm.batches import (
    Batches,
    get_bucket_count,
    iter_chunks,
    map_batches,
    map_texts,
    pack_by_key,
    store,
    unpack_column,
    to_utf8_bytes,
)
from seriesmart.llm.context_mixing import (
    ORDERS,
    SHARD_ORDER,
    ContextTable,
    Mixer,
    count_contexts,
    context_keys,
    extract_ngrams,
    predict_bits,
    build_context_table,
)
from seriesmart.llm.unigrams import find_count_threshold

# The cache is a hash table of 2**TABLE_BITS 16-byte slots. Its size affects speed, not scores.
TABLE_BITS, PROBES = 21, 4

COUNTED_AT_ONCE = 1 << 20
GRAMS_AT_ONCE = 4096
GRAMS_PER_STEP = 512

KeyCounts = tuple[np.ndarray, np.ndarray]
_PACKED_COUNTS_SCHEMA = "bucket long, keys binary, uses binary"
_CONTEXTS_SCHEMA = "hashes binary, states binary"
_NGRAM_COST_DTYPE = np.dtype([("gram", np.uint64), ("cost", np.float64)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: broadcast ``short`` contexts, ``shards`` of long contexts, and a ``mixer``.

    Texts are scored in two steps, so that other columns can be computed in the same pass:
    ``model.code_lengths(docs.select("doc_id", model.read("text").alias("code")), "code")``.
    """

    short: Broadcast
    shards: DataFrame
    shard_count: int
    mixer: Mixer
    table_bits: int

    def read(self, text: Column | str) -> Column:
        """Return the input to ``code_lengths``: a text's cached cost, size and uncached n-grams.

        The model ignores ASCII case and the type and amount of whitespace. A null or blank text
        counts as one byte, the end-of-text marker.
        """
        score_texts = partial(_score_texts_from_cache, cache=self._cache)
        return map_texts(
            text,
            lambda: score_texts,
            "struct<cached: double, bytes: long, rare: binary>",
        )

    def code_lengths(self, df: DataFrame, column_name: str) -> DataFrame:
        """Replace the column ``column_name``, produced by ``read``, with the text's code length.

        The new struct holds the text's ``bits``, the ``bytes`` the model read, and ``bits_per_byte``.
        """
        buckets = get_bucket_count(df)
        row_id = monotonically_increasing_id().alias("row")
        payload = struct(
            *df.drop(column_name).columns,
            col(column_name).dropFields("rare").alias(column_name),
        )
        df = store(df.select(payload.alias("carried"), f"{column_name}.rare", row_id))
        rare_df = df.select("row", "rare")
        partial_score = col("carried")[column_name]

        rare_counts_df = map_batches(
            rare_df,
            partial(_bucket_rare_ngrams, buckets=buckets),
            _PACKED_COUNTS_SCHEMA,
        )
        shards = self.shards.select("bucket", "hashes", "states").groupBy("bucket")
        score_rare = partial(_score_rare_ngrams, short=self.short, mixer=self.mixer)
        cogrouped = _group_by_shard(rare_counts_df, self.shard_count).cogroup(shards)
        shard_costs_df = cogrouped.applyInArrow(score_rare, "priced binary")
        bucket_fn = partial(_bucket_ngram_costs, buckets=buckets)
        costs_by_bucket = map_batches(
            shard_costs_df, bucket_fn, "bucket long, priced binary"
        ).groupBy("bucket")

        bucket_fn = partial(_bucket_rare_occurrences, buckets=buckets)
        occurrences = map_batches(
            rare_df, bucket_fn, "bucket long, keys binary, rows binary"
        ).groupBy("bucket")
        partial_sums_df = occurrences.cogroup(costs_by_bucket).applyInArrow(
            _sum_rare_costs_by_row, "row long, bits double"
        )
        rare_bits_df = partial_sums_df.groupBy("row").agg(
            F.sum("bits").alias("rare_bits")
        )

        bits = partial_score["cached"] + zeroifnull("rare_bits")
        num_bytes = partial_score["bytes"]
        length_fields = (
            bits.alias("bits"),
            num_bytes.alias("bytes"),
            (bits / num_bytes).alias("bits_per_byte"),
        )
        scored_payload = (
            col("carried")
            .withField(column_name, struct(*length_fields))
            .alias("carried")
        )
        return (
            df.join(rare_bits_df, "row", "left")
            .select(scored_payload)
            .select("carried.*")
        )

    @cached_property
    def _cache(self) -> Broadcast:
        counts_df = map_batches(self.shards.select("uses"), _unpack_counts, "uses long")
        min_count = (
            find_count_threshold(counts_df, (1 << self.table_bits) // 2) or np.inf
        )
        score_frequent = partial(
            _score_frequent_ngrams, short=self.short, mixer=self.mixer, least=min_count
        )
        frequent = map_batches(
            self.shards, score_frequent, "priced binary, uses binary"
        ).toArrow()
        pending = unpack_column(frequent["priced"], _NGRAM_COST_DTYPE)[
            unpack_column(frequent["uses"], np.int64).argsort()
        ]
        table = np.zeros(1 << self.table_bits, _NGRAM_COST_DTYPE)
        # The last write to a slot wins, so the most frequent n-grams need only a single probe.
        for probe in range(PROBES):
            slots = _hash_slots(pending["gram"], len(table), probe)
            is_free = table["cost"][slots] == 0
            table[slots[is_free]] = pending[is_free]
            pending = pending[table["gram"][slots] != pending["gram"]]
        return self.shards.sparkSession.sparkContext.broadcast(table)


def fit_language_model(docs: DataFrame, table_bits: int = TABLE_BITS) -> LanguageModel:
    """Train a language model on every byte of the ``text`` column.

    Null is treated as empty text, and duplicate rows are counted each time they occur. With no
    input rows, the model assigns about eight bits to every byte.
    """
    buckets = get_bucket_count(docs)
    texts_df = docs.select(to_utf8_bytes("text").alias("text"))
    bucketed_df = map_batches(
        texts_df, partial(_bucket_ngrams, buckets=buckets), _PACKED_COUNTS_SCHEMA
    )
    shards = store(
        _group_by_shard(bucketed_df, buckets).applyInArrow(
            _build_shard, f"{_PACKED_COUNTS_SCHEMA}, {_CONTEXTS_SCHEMA}"
        )
    )
    short_contexts = docs.sparkSession.sparkContext.broadcast(
        _collect_short_contexts(shards, buckets)
    )

    schema = "cell long, value double, experience double"
    train = partial(_train_mixer, short=short_contexts)
    parameters_df = map_batches(shards, train, schema).filter("experience > 0")
    weighted_mean = F.sum(col("value") * col("experience")) / F.sum("experience")
    averaged = parameters_df.groupBy("cell").agg(weighted_mean.alias("value")).toArrow()
    mixer = Mixer()
    mixer.parameters[averaged["cell"].to_numpy()] = averaged["value"].to_numpy()
    return LanguageModel(short_contexts, shards, buckets, mixer, table_bits)


def _bucket_ngrams(batches: Batches, buckets: int) -> Batches:
    texts = (
        chunk["text"].to_pylist()
        for batch in batches
        for chunk in iter_chunks(batch, "text")
    )
    return _bucket_counts((extract_ngrams(chunk)[0] for chunk in texts), buckets)


def _bucket_counts(ngram_chunks: Iterable[np.ndarray], buckets: int) -> Batches:
    """Count a task's n-grams and hash-partition them evenly into buckets."""
    for ngrams, counts in _combine_counts(
        np.unique(chunk, return_counts=True) for chunk in ngram_chunks
    ):
        yield pack_by_key("bucket", mix64(ngrams) % buckets, keys=ngrams, uses=counts)


def _group_by_shard(bucketed_df: DataFrame, shard_count: int) -> GroupedData:
    """Group n-grams by shard, pre-aggregating so that a hot shard receives each n-gram only once."""

    def assign_shards(bucket: pa.Table) -> pa.Table:
        ngrams, counts = _sum_bucket_counts(bucket)
        shard_ids = (context_keys(ngrams, SHARD_ORDER)[0] >> 4).view(
            np.int64
        ) % shard_count
        return pa.table(
            {"bucket": shard_ids, "gram": ngrams.view(np.int64), "uses": counts}
        )

    counts_df = bucketed_df.groupBy("bucket").applyInArrow(
        assign_shards, "bucket long, gram long, uses long"
    )
    return counts_df.groupBy("bucket")


def _build_shard(shard: pa.Table) -> pa.Table:
    """Pack a shard's n-grams, their counts and all their long contexts into a single row."""
    ngrams, counts = sum_by_key(
        shard["gram"].to_numpy().view(np.uint64), shard["uses"].to_numpy()
    )
    row = {
        "bucket": shard["bucket"][:1],
        "keys": [ngrams.tobytes()],
        "uses": [counts.tobytes()],
    }
    return pa.table(
        row | _serialize_contexts(*count_contexts(ngrams, counts, ORDERS[SHARD_ORDER:]))
    )


def _collect_short_contexts(shards: DataFrame, buckets: int) -> ContextTable:
    """Collect the contexts that span shards. At up to two bytes, at most 1.1 million exist (45 MB)."""

    def bucket_contexts(batches: Batches) -> Batches:
        parts = (
            _sum_bucket_counts(chunk)
            for batch in batches
            for chunk in iter_chunks(batch, "keys")
        )
        for keys, counts in _combine_counts(
            count_contexts(*part, ORDERS[:SHARD_ORDER]) for part in parts
        ):
            yield pack_by_key("bucket", (keys >> 4) % buckets, keys=keys, uses=counts)

    def build_contexts(bucket: pa.Table) -> pa.Table:
        return pa.table(_serialize_contexts(*_sum_bucket_counts(bucket)))

    bucketed_df = map_batches(
        shards.select("keys", "uses"), bucket_contexts, _PACKED_COUNTS_SCHEMA
    )
    return _deserialize_contexts(
        bucketed_df.groupBy("bucket")
        .applyInArrow(build_contexts, _CONTEXTS_SCHEMA)
        .toArrow()
    )


def _serialize_contexts(keys: np.ndarray, uses: np.ndarray) -> dict[str, list[bytes]]:
    hashes, states = build_context_table(keys, uses)
    return {"hashes": [hashes.tobytes()], "states": [states.tobytes()]}


def _deserialize_contexts(rows: pa.Table) -> ContextTable:
    """Merge the serialized contexts of any number of rows into one table."""
    hashes = unpack_column(rows["hashes"], np.uint64)
    order = np.argsort(hashes, kind="stable")
    return ContextTable(
        hashes[order], unpack_column(rows["states"], np.uint16).reshape(-1, 16)[order]
    )


def _train_mixer(batches: Batches, short: Broadcast) -> Batches:
    """Train a mixer in one online pass over a task's n-grams, in random order, weighted by count."""
    mixer, rng = Mixer(), np.random.default_rng(0)
    for block in _iter_shard_blocks(batches, COUNTED_AT_ONCE // 4):
        (ngrams, counts), long_contexts = _sum_bucket_counts(
            block
        ), _deserialize_contexts(block)
        # Split a frequent n-gram's weight over several samples so it cannot dominate a mini-batch.
        weights = counts / counts.mean()
        repeats = np.ceil(weights / 4).astype(np.int64)
        order = rng.permutation(range_indices(repeats))
        for part in _iter_slices(len(order), GRAMS_PER_STEP):
            bits = predict_bits(
                short.value, long_contexts, ngrams[order[part]], counted=True
            )
            mixer.learn(bits, np.tile(weights[order[part]] / repeats[order[part]], 8))
    yield pa.record_batch(
        {
            "cell": np.arange(len(mixer.parameters)),
            "value": mixer.parameters.astype(float),
            "experience": mixer.experience,
        }
    )


def _iter_shard_blocks(batches: Batches, flush_threshold: int) -> Iterator[pa.Table]:
    """Yield blocks of whole shards, flushing once more than ``flush_threshold`` n-grams are buffered."""
    buffer, num_buffered = [], 0
    for batch in batches:
        for row, size in enumerate(_ngram_counts(batch["keys"]).tolist()):
            buffer.append(batch[row : row + 1])
            num_buffered += size
            if num_buffered > flush_threshold:
                yield pa.Table.from_batches(buffer)
                buffer, num_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpack_counts(batches: Batches) -> Batches:
    return (
        pa.record_batch({"uses": unpack_column(batch["uses"], np.int64)})
        for batch in batches
    )


def _score_ngrams(
    ngrams: np.ndarray, shard: pa.Table, short: Broadcast, mixer: Mixer
) -> np.ndarray:
    scored = np.empty(len(ngrams), _NGRAM_COST_DTYPE)
    long_contexts = _deserialize_contexts(shard)
    scored["gram"] = ngrams
    for part in _iter_slices(len(ngrams), GRAMS_AT_ONCE):
        scored["cost"][part] = mixer.costs(
            predict_bits(short.value, long_contexts, ngrams[part])
        )
    return scored


def _score_frequent_ngrams(
    batches: Batches, short: Broadcast, mixer: Mixer, least: float
) -> Batches:
    for shard in _iter_shard_blocks(batches, GRAMS_AT_ONCE):
        ngrams, counts = _sum_bucket_counts(shard)
        scored = _score_ngrams(ngrams[counts >= least], shard, short, mixer)
        counts = counts[counts >= least]
        yield pa.record_batch(
            {"priced": [scored.tobytes()], "uses": [counts.tobytes()]}
        )


def _score_texts_from_cache(texts: list[bytes], cache: Broadcast) -> list[tuple]:
    def lookup_costs(ngrams: np.ndarray, probe: int) -> np.ndarray:
        entries = cache.value.take(_hash_slots(ngrams, len(cache.value), probe))
        return entries["cost"] * (entries["gram"] == ngrams)

    ngrams, sizes = extract_ngrams(texts)
    costs = lookup_costs(ngrams, 0)
    starts = start_offsets(sizes)
    misses = np.flatnonzero(costs == 0)
    for probe in range(1, PROBES):
        costs[misses] = lookup_costs(ngrams[misses], probe)
        misses = misses[costs[misses] == 0]
    rare_ngrams = map(
        np.ndarray.tobytes,
        np.split(ngrams[misses], np.searchsorted(misses, starts[1:])),
    )
    return list(
        zip(np.add.reduceat(costs, starts).tolist(), sizes.tolist(), rare_ngrams)
    )


def _bucket_rare_ngrams(batches: Batches, buckets: int) -> Batches:
    return _bucket_counts(
        (unpack_column(batch["rare"], np.uint64) for batch in batches), buckets
    )


def _bucket_rare_occurrences(batches: Batches, buckets: int) -> Batches:
    for batch in batches:
        ngrams = unpack_column(batch["rare"], np.uint64)
        row_ids = np.repeat(batch["row"].to_numpy(), _ngram_counts(batch["rare"]))
        for part in _iter_slices(len(ngrams), COUNTED_AT_ONCE):
            yield pack_by_key(
                "bucket",
                mix64(ngrams[part]) % buckets,
                keys=ngrams[part],
                rows=row_ids[part],
            )


def _score_rare_ngrams(
    wanted: pa.Table, shard: pa.Table, short: Broadcast, mixer: Mixer
) -> pa.Table:
    scored = _score_ngrams(
        wanted["gram"].to_numpy().view(np.uint64), shard, short, mixer
    )
    return pa.table({"priced": [scored.tobytes()]})


def _bucket_ngram_costs(batches: Batches, buckets: int) -> Batches:
    """Bucket the costs of many shards at once, to avoid a tiny row per shard and bucket."""
    for batch in batches:
        scored = unpack_column(batch["priced"], _NGRAM_COST_DTYPE)
        yield pack_by_key("bucket", mix64(scored["gram"]) % buckets, priced=scored)


def _sum_rare_costs_by_row(uses: pa.Table, prices: pa.Table) -> pa.Table:
    """Sum the costs of one bucket's rare n-grams for each row that contains them."""
    scored = unpack_column(prices["priced"], _NGRAM_COST_DTYPE)
    indices = pc.index_in(
        pa.array(unpack_column(uses["keys"], np.uint64)), pa.array(scored["gram"])
    )
    row_ids, bits = sum_by_key(
        unpack_column(uses["rows"], np.int64), scored["cost"][indices.to_numpy()]
    )
    return pa.table({"row": row_ids, "bits": bits})


def _ngram_counts(packed: pa.Array) -> np.ndarray:
    return pc.binary_length(packed).to_numpy() // 8


def _combine_counts(
    parts: Iterable[KeyCounts], limit: int = COUNTED_AT_ONCE
) -> Iterator[KeyCounts]:
    """Sum counts by key, flushing whenever more than ``limit`` distinct keys are buffered."""
    buffer, num_unmerged = [], 0
    for part in parts:
        buffer.append(part)
        num_unmerged += len(part[0])
        if num_unmerged > limit:
            buffer = [sum_by_key(*map(np.concatenate, zip(*buffer)))]
            num_unmerged = 0
            if len(buffer[0][0]) > limit:
                yield buffer.pop()
    if buffer:
        yield sum_by_key(*map(np.concatenate, zip(*buffer)))


def _sum_bucket_counts(bucket: pa.Table) -> KeyCounts:
    return sum_by_key(
        unpack_column(bucket["keys"], np.uint64),
        unpack_column(bucket["uses"], np.int64),
    )


def _iter_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _hash_slots(ngrams: np.ndarray, table_size: int, probe: int) -> np.ndarray:
    home_slots = (
        (ngrams ^ ngrams >> 29) * GOLDEN >> 65 - table_size.bit_length()
    ).view(np.int64)
    return (home_slots + probe) % table_size if probe else home_slots
