import re

import pytest

import corpus_pipeline
from newsloom.llm import queries
from newsloom.sources.dataset import table_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    edge_case_documents,
    generate_text,
)
from tests.support import rows, collect_tuples


def folder(spark, tmp_path, pairs):
    docs_df = corpus(spark, pairs, CONFLICTING_COLUMNS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(table_path(tmp_path, "documents"))
    benchmark_df = corpus(spark, [(1, generate_text("question", 20))], key="item_id")
    benchmark_df.write.parquet(table_path(tmp_path, "benchmark"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n, 400)) for n in range(40)]
    # The low-quality documents and the password are synthetic test data.
    low_quality = [
        (100 + n, generate_text(-n).upper().replace(" ", "!! ")) for n in range(8)
    ]
    duplicates = [(200, clean[0][1]), (201, clean[1][1] + " the")]
    contaminated = (300, f"{generate_text(300)} {generate_text('question', 20)}")
    secret = (400, f"{generate_text(400)} passwd=hunter22")
    data_dir = folder(
        spark,
        tmp_path,
        [
            *clean,
            *low_quality,
            *duplicates,
            contaminated,
            secret,
            *edge_case_documents(),
        ],
    )

    docs_df = queries.read_corpus(spark, data_dir)
    dropped_ids = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.schema == docs_df.schema
        dropped_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs_df, dropped_ids[name] = output_df, [
            doc_id for (doc_id,) in collect_tuples(dropped_df)
        ]
    assert dropped_ids == {
        "quality": [None, *range(100, 108), 900, 901, 902],
        "near_duplicates": [200, 201, 905],
        "decontamination": [300],
        "secrets": [],
    }
    redacted = f"{generate_text(400)} {corpus_pipeline.REDACTED}"
    assert collect_tuples(docs_df.where("doc_id = 400"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_tuples(packed_df.where("piece = 0"), "doc_id") == collect_tuples(
        docs_df, "doc_id"
    )


def test_handles_empty_input(spark, tmp_path):
    assert not rows(corpus_pipeline.run(spark, folder(spark, tmp_path, [])))


@pytest.mark.parametrize(
    "query",
    [
        queries.document_licenses,
        queries.document_secrets,
        queries.benchmark_overlap,
        queries.document_shards,
    ],
)
def test_scans_and_sharding_avoid_python_udfs_and_cross_joins(
    spark, tiny_dir, stored_plans, query
):
    query(spark, tiny_dir).explain()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", stored_plans())
