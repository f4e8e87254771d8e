"""Test the pipeline on synthetic documents, and every report on empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offerloom.llm import bpe, jobs
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_prose
from tests.support import assert_rows_equal, table

PASSAGE = generate_prose(90, 101)
QUESTION = generate_prose(25, 102)
SYNTHETIC_DOCUMENTS = {
    20: generate_prose(200, 20),
    21: generate_prose(200, 20),
    22: generate_prose(200, 20).replace(" ", "  "),
    23: f"{generate_prose(100, 23)}<{PASSAGE}>end",
    24: f"{generate_prose(100, 24)}[{PASSAGE}]end",
    25: f"{generate_prose(100, 25)} {QUESTION.replace(',', ';')}",
    26: "buy now " * 200,
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("planted")
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "kept": F.lit(None).cast("int"),
        "row": F.lit("x"),
    }
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), *SYNTHETIC_DOCUMENTS.items()]
    ).withColumns(extra_columns)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(
        spark, [(1, QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, planted_dir, tmp_path):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    clean_ids = [None, 1, 8, 9, 9, 10, 20, 23, 24]
    ids_per_stage = [
        [*clean_ids, 8, 21, 22, 25],
        [*clean_ids, 25],
        [*clean_ids, 25],
        clean_ids,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], ids_per_stage, strict=True
    ):
        stage(spark, docs_df, planted_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        assert_rows_equal(docs_df.select("doc_id"), zip(expected_ids))


def test_pipeline_output_decodes_to_cleaned_texts(spark, planted_dir, tokenizer_dir):
    clean_rows = [
        row for row in set(make_edge_case_rows()) if len((row[1] or "").split()) >= 50
    ]
    clean_rows += [
        (doc_id, SYNTHETIC_DOCUMENTS[doc_id].replace(PASSAGE, ""))
        for doc_id in (20, 23, 24)
    ]
    tokens_df = corpus_pipeline.run(spark, planted_dir)
    decoded_df = bpe.decode(tokens_df, str(tokenizer_dir / jobs.BYTE_RANKS_FILE))
    expected = [(doc_id, text.encode(), True) for doc_id, text in clean_rows]
    assert_rows_equal(decoded_df.select("doc_id", "decoded", "round_trip"), expected)


@pytest.mark.parametrize(
    "job",
    [
        jobs.compression_quality,
        jobs.byte_bpe_round_trip,
        jobs.token_record_files,
        jobs.hidden_markov_scores,
        jobs.repeated_span_removal,
        jobs.simhash_groups,
        jobs.licence_scan,
        jobs.benchmark_contamination,
        jobs.rendezvous_shards,
        jobs.exact_duplicate_groups,
        jobs.periodic_run_report,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_corpus_dir, job):
    result_df = job(spark, empty_corpus_dir)
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []
