"""Every corpus operator gives a result for odd rows, clashing columns and empty tables."""

import os

import pytest

import corpus_pipeline
from mercata.llm import (
    decontamination, fingerprints, language_id, line_dedup, near_dedup, repeated_strings, sentencepiece, sharding, token_counts,
    url_filters,
)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
OPERATORS = {
    "fingerprints": fingerprints.compared_with_edits,
    "similar": lambda d: fingerprints.similar_documents(d),
    "lines": line_dedup.without_repeated_runs,
    "strings": repeated_strings.without_repeats,
    "tokens": lambda d: token_counts.counted(d, RANKS, "v1"),
    "language": lambda d: language_id.identify(d, language_id.fit(d)),
    "leaks": lambda d: decontamination.leaks(d, d.selectExpr("doc_id as item_id", "text")),
    "urls": lambda d: url_filters.judge(d, [url_filters.Rule("block", "com/")], id_col="doc_id", url="text"),
    "pieces": lambda d: d.select("doc_id", sentencepiece.encode(d["text"], MODEL)),
    "near": near_dedup.near_duplicates,
    "shards": sharding.balanced_shards,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(docs, name):
    rows = OPERATORS[name](docs).collect()
    if name not in ("similar", "leaks"):
        assert len(rows) == docs.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(docs, name):
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_pipeline_stages_take_odd_rows(spark, docs, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns, name
    final = corpus_pipeline.tokens(spark, left, folder).collect()
    assert 0 < len(final) < docs.count()
    assert all(row.exact for row in final)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
