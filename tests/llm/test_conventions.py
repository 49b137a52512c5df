"""Conventions shared by all operators: handling of empty input, null rows and column name collisions, and query plan checks."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sensorlens.llm import queries
from sensorlens.llm.byte_bpe import Vocabulary, encode
from sensorlens.llm.chunk_dedup import remove_repeated_chunks
from sensorlens.llm.decision_lists import DecisionList
from sensorlens.llm.embedding_dedup import near_duplicate_vectors
from sensorlens.llm.mixing import mix_sources, plan_mix
from sensorlens.llm.ngram_scoring import score_documents
from sensorlens.llm.quality import apply_quality_rules
from sensorlens.llm.simhash import drop_near_duplicates
from sensorlens.llm.staging import stage_checkpoint, stage_table
from sensorlens.llm.suffix_dedup import remove_repeats
from sensorlens.llm.token_counts import count_tokens
from sensorlens.llm.url_filter import classify_urls
from tests.llm.support import generate_text
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe

INPUT_SCHEMA = "doc_id long, text string, source string, url string, html string, vec_id long, embedding array<float>"
ROWS = [
    (1, generate_text(0, 30), "s", "http://made-up.net/", "", 1, [1.0]),
    (None,) * 7,
]
INTERNAL_COLUMN_NAMES = [
    "data",
    "doc_order",
    "text_hash",
    "start",
    "node",
    "count",
    "vector",
    "lines",
    "draw",
    "a.b `c`",
]

OPERATORS = {
    "suffix arrays": (remove_repeats, "n_bytes"),
    "chunks": (remove_repeated_chunks, "spans"),
    "simhash": (drop_near_duplicates, None),
    "token counts": (
        lambda df: count_tokens(df, queries.tokenizer_path("piece_bpe_32k.model")),
        "n_tokens",
    ),
    "n-grams": (score_documents, "n_words"),
    "quality": (lambda df: apply_quality_rules(df, DecisionList()), "kept"),
    "bpe": (
        lambda df: encode(
            df, Vocabulary({bytes([value]): value for value in range(256)})
        ),
        "ids",
    ),
    "urls": (lambda df: classify_urls(df, queries.URL_RULES), "host"),
    "embeddings": (near_duplicate_vectors, "component_id"),
    "mixing": (lambda df: mix_sources(df, plan_mix(df, [1])), "copy"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_null_rows_and_column_name_collisions(spark, name):
    operator, output_column = OPERATORS[name]
    empty_result = operator(create_dataframe(spark, [], INPUT_SCHEMA))
    assert empty_result.collect() == []

    extra_columns = (
        [*INTERNAL_COLUMN_NAMES, output_column.upper()]
        if output_column
        else INTERNAL_COLUMN_NAMES
    )
    result = operator(
        create_dataframe(spark, ROWS, INPUT_SCHEMA).withColumns(
            dict.fromkeys(extra_columns, F.lit("extra"))
        )
    )
    assert sorted(result.drop(*INTERNAL_COLUMN_NAMES).dtypes) == sorted(
        empty_result.dtypes
    )
    rows = [row.asDict() for row in result.collect()]
    assert any(row["doc_id"] == 1 for row in rows)
    if name != "n-grams":
        assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {
            "extra"
        }


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.source_mix, queries.url_verdicts]
)
def test_native_operators_avoid_python_udfs_and_shuffles(
    spark, corpus_dir, capsys, query
):
    query(spark, corpus_dir).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "hashpartitioning", "Cartesian")
    )


def test_staging_cleans_up_shuffle_files(spark, tmp_path):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(3)
    staged_dfs = [
        stage_checkpoint(shuffled_df),
        stage_table(shuffled_df, str(tmp_path / "table")),
    ]
    deadline = time.monotonic() + 20
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
    assert [len(df.collect()) for df in staged_dfs] == [1000, 1000]


def test_results_can_be_reread_after_intermediate_cleanup(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    result = remove_repeats(
        create_dataframe(
            spark, [(1, "ab" * 90), (2, "ab" * 60)], "doc_id long, text string"
        )
    )
    assert spark.conf.get(config_key) == "false"
    for _ in range(2):
        assert_same_rows(result.select("doc_id", "kept_text"), [(1, "ab"), (2, "")])
