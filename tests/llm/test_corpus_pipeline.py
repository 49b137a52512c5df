from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorlens.llm.queries import load_default_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support.tables import create_dataframe

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(1, 60)


def generate_spam(seed):
    """Generate synthetic spam that passes the base quality rules."""
    return generate_text(seed, 50).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    texts = {
        **{seed: generate_text(seed, 80) for seed in range(10, 30)},
        **{seed: generate_spam(seed) for seed in range(30, 40)},
        40: generate_text(10, 80).replace(" ", "  "),
        41: f"{generate_text(41, 40)}[{PASSAGE}]",
        42: f"{generate_text(42, 40)}({PASSAGE})",
        **dict(enumerate(EDGE_CASE_TEXTS, start=50)),
    }
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(20, 37)]
    data_dir = tmp_path_factory.mktemp("corpus")
    colliding_columns_df = create_dataframe(
        spark, [*rows, rows[2]], CORPUS_SCHEMA
    ).withColumns({"kept": F.lit(False), "size": F.lit("large")})
    colliding_columns_df.write.parquet(str(data_dir / "documents.parquet"))
    create_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir), texts


def test_pipeline_applies_every_stage(spark, tables):
    data_dir, texts = tables
    decoded_text = (
        load_default_vocabulary().decode(F.col("ids")).cast("string").alias("text")
    )
    result = (
        corpus_pipeline.run(spark, data_dir)
        .select("doc_id", "source", decoded_text)
        .collect()
    )
    expected_texts = {doc_id: texts[doc_id] for doc_id in (*range(10, 30), 41)} | {
        42: f"{generate_text(42, 40)}()"
    }
    assert all(row.text == expected_texts[row.doc_id] for row in result)
    copy_counts = Counter(row.doc_id for row in result)
    assert {copy_counts[doc_id] for doc_id in expected_texts if doc_id % 3 == 0} == {2}
    assert {copy_counts[doc_id] for doc_id in expected_texts if doc_id % 3 == 1} <= {
        1,
        2,
    }
    assert {copy_counts[doc_id] for doc_id in expected_texts if doc_id % 3 == 2} <= {
        0,
        1,
    }


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["empty", "nulls"])
def test_each_stage_handles_empty_and_null_input(spark, tables, rows):
    input_df = create_dataframe(spark, rows, CORPUS_SCHEMA)
    results = [stage(spark, input_df, tables[0]) for _, stage in corpus_pipeline.STAGES]
    assert [len(result.collect()) for result in results] == (
        [0, 1, 2, 0, 2] if rows else [0] * 5
    )
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
