"""Test word statistics against a reference implementation, and compression bands on synthetic text."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from offerloom.llm import jobs
from offerloom.llm.quality import (
    CompressionBands,
    assess_quality,
    bands_from_labels,
    drop_low_quality,
    labelled_ratios,
)
from tests.llm.corpora import create_documents_df, generate_prose
from tests.support import assert_rows_equal, settings, table


def reference_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(count - 1 for count in Counter(lines).values()),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def generate_base85_noise(n_words: int) -> str:
    """Generate space-separated words of Base85-encoded random bytes."""
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def test_statistics_match_reference(spark, corpus_dir, corpus_rows):
    report_df = jobs.compression_quality(spark, corpus_dir)
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in corpus_rows]
    assert_rows_equal(report_df.select(report_df.columns[:7]), expected)
    assert report_df.filter("base_failed AND kept").isEmpty()


def test_bands_reject_low_quality_text_that_passes_word_rules(spark):
    repetitive_text = " ".join(f"{'=' * 60}{i}" for i in range(70))
    cases = {
        "repetitive": repetitive_text,
        "incompressible": generate_base85_noise(200),
        "repetitive chunks": f"{generate_prose(900)} {repetitive_text}",
        "incompressible chunks": f"{generate_prose(1500)} {generate_base85_noise(200)}",
    }
    assessed_df = assess_quality(create_documents_df(spark, enumerate(cases.values())))
    assert_rows_equal(
        assessed_df.select("doc_id", "base_failed", "kept", "band_failure"),
        [(doc_id, False, False, failure) for doc_id, failure in enumerate(cases)],
    )


@pytest.mark.parametrize("n_words", [50, 100, 400, 3000, 50_000])
def test_prose_is_within_band_at_any_length(n_words):
    assert CompressionBands().judge(generate_prose(n_words).encode())[1:] == (
        0,
        0,
        None,
    )


def test_limits_are_interpolated_by_text_length():
    bands = CompressionBands(((100, 0.5, 1.0), (10_000, 0.1, 0.6)))
    assert bands.limits(99) == (0, float("inf"))
    assert bands.limits(100) == (0.5, 1.0)
    assert bands.limits(1000) == pytest.approx((0.3, 0.8))
    assert bands.limits(10**9) == (0.1, 0.6)


def test_calibration_improves_held_out_recall_with_few_false_positives(
    spark, large_data
):
    docs_df = spark.read.parquet(f"{large_data}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_data}/labels.parquet")
    labelled_df = docs_df.join(labels_df, "doc_id")
    default_bands = CompressionBands()
    calibrated_bands = default_bands.calibrated(
        labelled_df.filter("quality = 1 AND doc_id % 2 = 0")
    )

    def compute_rejection_rates(bands: CompressionBands) -> dict[int, float]:
        assessed_df = assess_quality(
            labelled_df.filter("doc_id % 2 = 1"), bands
        ).filter("n_words >= 50")
        is_rejected = F.col("band_failure").isNotNull().cast("int")
        return dict(assessed_df.groupBy("quality").agg(F.avg(is_rejected)).collect())

    default_rates = compute_rejection_rates(default_bands)
    calibrated_rates = compute_rejection_rates(calibrated_bands)
    assert default_rates[1] == 0 and calibrated_rates[1] < 0.01
    assert default_rates[0] > 0.3 and calibrated_rates[0] > default_rates[0] + 0.1
    assert (
        default_bands.calibrated(create_documents_df(spark, [(1, None)]))
        == default_bands
    )


def test_report_and_stage_reject_held_out_low_quality_text_that_passes_word_rules(
    spark, large_data, tmp_path
):
    docs_df = spark.read.parquet(f"{large_data}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_data}/labels.parquet")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")

    report_df = jobs.compression_quality(spark, str(tmp_path))
    held_out_df = report_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    rejection_rates = dict(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(NOT kept))")).collect()
    )
    assert rejection_rates[0] > 0.5 and rejection_rates[1] < 0.01

    filtered_df = corpus_pipeline.filter_quality(
        spark, docs_df.repartition(5), str(tmp_path)
    )
    assert_rows_equal(
        filtered_df.select("doc_id"),
        report_df.filter("kept").select("doc_id").collect(),
    )


def test_lengths_without_calibration_data_keep_default_limits(spark):
    default_bands = CompressionBands()
    calibrated_bands = default_bands.calibrated(
        create_documents_df(spark, enumerate([generate_prose(300)] * 20))
    )
    assert calibrated_bands.limits(2048)[0] > default_bands.limits(2048)[0]
    for n_bytes in (63, 64, 200, 100_000):
        assert calibrated_bands.limits(n_bytes) == default_bands.limits(n_bytes)


def test_ratios_and_filter_decisions_match_reference(spark, medium_data):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    sizes, *bounds = np.array(bands_from_labels(docs_df, medium_data).bands).T
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress

    def is_outlier(text: bytes) -> bool:
        low, high = (
            np.interp(np.log(len(text)), np.log(sizes), bound) for bound in bounds
        )
        return len(text) >= 64 and not low <= len(compress(text)) / len(text) <= high

    expected = []
    for row in docs_df.collect():
        text = row.text.encode()
        chunks = [text[offset : offset + 1024] for offset in range(0, len(text), 1024)]
        if len(chunks[-1]) < 64:
            chunks[-2:] = [b"".join(chunks[-2:])]
        outlier_fraction = sum(map(len, filter(is_outlier, chunks))) / len(text)
        is_rejected = (
            reference_statistics(row.text)[-1]
            or is_outlier(text)
            or outlier_fraction > 0.3
        )
        expected.append((row.doc_id, len(compress(text)) / len(text), not is_rejected))
    report_df = jobs.compression_quality(spark, medium_data)
    assert_rows_equal(report_df.select("doc_id", "compression_ratio", "kept"), expected)


def test_fit_recovers_known_quantile_curves_and_is_stable_as_rows_are_added(spark):
    def compute_ratio(n_bytes, deviation):
        return (
            1.6 * n_bytes**-0.15 * np.exp(deviation * (0.2 - 0.01 * np.log2(n_bytes)))
        )

    def fit_bands(n_rows: int) -> CompressionBands:
        rows = zip(
            lengths[:n_rows].tolist(),
            compute_ratio(lengths, deviations)[:n_rows].tolist(),
        )
        return CompressionBands().fitted(
            table(spark, rows, "n_bytes long, ratio double"), 0.05, 0
        )

    rng = np.random.default_rng(0)
    lengths = np.round(2 ** rng.uniform(8, 15, 20_000)).astype(int)
    deviations = rng.uniform(-1, 1, 20_000)
    bands = fit_bands(20_000)
    for n_bytes in (300, 1000, 5000, 30_000):
        assert bands.limits(n_bytes) == pytest.approx(
            compute_ratio(n_bytes, np.r_[-0.9, 0.9]), rel=0.01
        )
    assert (
        np.abs(
            np.diff([fit_bands(n).limits(2000) for n in range(17, 24)], axis=0)
        ).max()
        < 0.03
    )


def test_calibration_handles_null_duplicate_and_conflicting_labels(spark, tmp_path):
    texts = {
        doc_id: generate_prose(100 + 30 * i, i)
        for i, doc_id in enumerate([1, 2, 3, 4, None])
    }
    docs_df = create_documents_df(spark, [*texts.items(), (5, None)]).withColumn(
        "ratio", F.lit("mine")
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (None, 1),
        (5, 1),
        (6, 1),
    ]
    table(spark, labels, "doc_id int, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = CompressionBands().calibrated(docs_df.filter("doc_id <= 2"))
    assert bands_from_labels(docs_df, str(tmp_path)) == expected != CompressionBands()
    assert bands_from_labels(docs_df.limit(0), str(tmp_path)) == CompressionBands()


def test_label_join_does_not_shuffle_text_column(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query_execution = labelled_ratios(
            docs_df, labels_df, CompressionBands()
        )._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
    exchange_inputs = re.findall(r"Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_short_trailing_chunk_is_merged_into_previous_chunk():
    text = generate_prose(400).encode()[:1024] + b"=" * 1060
    assert CompressionBands().judge(text)[1] == 1060 / len(text)


def test_limits_are_inclusive(spark):
    text = generate_prose(60).encode()
    ratio = CompressionBands().judge(text)[0]
    assert CompressionBands(((1, ratio, ratio),)).judge(text)[3] is None
    repeated_words = [f"a{n}" for n in range(13)]
    unique_words = [f"b{n}" for n in range(26)]
    texts = [
        generate_prose(50),
        generate_prose(49),
        *(
            " ".join(repeated_words + unique_words[skip:] + repeated_words)
            for skip in (0, 1)
        ),
    ]
    assessed_df = assess_quality(create_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        assessed_df.select("doc_id", "base_failed"),
        enumerate([False, True, False, True]),
    )


def test_filter_preserves_input_columns_with_colliding_names(spark):
    extra_columns = {name: F.lit("mine") for name in ("kept", "n_words", "row", "a.b")}
    docs_df = create_documents_df(
        spark, [(1, generate_prose(80)), (2, "too short"), (3, None)]
    ).withColumns(extra_columns)
    assert_rows_equal(
        drop_low_quality(docs_df), [(1, generate_prose(80), *["mine"] * 4)]
    )
    assert_rows_equal(
        assess_quality(docs_df).select("kept"), [(True,), (False,), (False,)]
    )
