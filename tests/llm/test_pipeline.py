import zlib

import pytest

import corpus_pipeline
from seriesmart.llm import queries
from seriesmart.llm.batches import store
from tests.llm.corpus import make_df, generate_text
from tests.support import collect_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
PER_DOCUMENT_QUERIES = [
    queries.group_near_duplicates,
    queries.remove_repeated_passages,
    queries.score_toxicity,
    queries.score_quality,
    queries.pseudonymize_documents,
    queries.score_language_model,
    queries.find_benchmark_leaks,
]
OTHER_QUERIES = [
    queries.extract_main_text,
    queries.search_embeddings,
    queries.pack_sequences,
]

# The insult, benchmark item and email address are synthetic.
ITEM = generate_text(999, 40)
ADDRESS = "jo.doe@example.org"
TOXIC_DOC_IDS = set(range(0, 300, 7))
TEXTS = {
    n: generate_text(n, 80) + " grubnik" * (n in TOXIC_DOC_IDS) for n in range(300)
} | {
    300: generate_text(1, 80),
    301: generate_text(301, 3000),
    302: generate_text(301, 3000) + " ba",
    303: f"{generate_text(303, 50)} {ITEM}",
    304: f"{generate_text(304, 50)} {ADDRESS}",
    305: None,
    306: "",
}


def write_tables(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        df = make_df(spark, schema, rows.get(name, []))
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    docs = [
        (n, text, None, ("web", "books", None)[n % 3], None)
        for n, text in TEXTS.items()
    ]
    # Invert the held-out toxicity labels so that any leakage into training shows in the results.
    held_out = {n: zlib.crc32(str(n).encode()) % 5 == 0 for n in range(300)}
    label_rows = [
        (n, n % 2, int((n in TOXIC_DOC_IDS) != is_held_out))
        for n, is_held_out in held_out.items()
    ]
    tables = {
        "documents": [*docs, docs[1]],
        "labels": label_rows,
        "benchmark": [(1, ITEM)],
    }
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no_corpus"))


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids[name] = [doc_id for (doc_id,) in collect_rows(dropped_df)]
        docs = output_df
    assert dropped_ids == {
        "toxicity": sorted(TOXIC_DOC_IDS),
        "near_duplicates": [1, 300, 302, 306],
        "decontamination": [303],
        "pii": [],
    }
    texts = dict(collect_rows(docs, "doc_id text"))
    assert [n for n, text in texts.items() if text != TEXTS[n]] == [304]
    assert ADDRESS not in texts[304]

    def count_packed_tokens(segments_df):
        return collect_rows(segments_df.groupBy("doc_id", "doc_tokens").sum("length"))

    token_counts = count_packed_tokens(corpus_pipeline.run(spark, folder))
    assert token_counts == count_packed_tokens(
        corpus_pipeline.pack(spark, docs, folder)
    )
    assert [
        n
        for n, doc_tokens, packed_tokens in token_counts
        if doc_tokens == packed_tokens
    ] == list(texts)


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_input_row(spark, folder, query):
    assert sorted(row.doc_id for row in query(spark, folder).collect()) == sorted(
        [*TEXTS, 1]
    )


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, *OTHER_QUERIES, corpus_pipeline.run]
)
def test_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
