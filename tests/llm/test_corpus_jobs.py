"""End-to-end tests of the corpus jobs and pipeline on the test datasets."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pressgauge.llm import queries
from pressgauge.llm.corpus import read_corpus_table
from pressgauge.llm.tokens.dataset import read_token_ids
from pressgauge.sources.files import materialize, get_shared_folder
from tests.compare import collect_sorted_tuples
from tests.llm.made_up import (
    WORD_PATTERN,
    collect_dicts,
    documents,
    replace_random_words,
    make_edge_case_rows,
    sort_rows,
)
from tests.llm.test_near_duplicates import reference_duplicate_clusters
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_token_ids import tokenizer_file


@pytest.fixture(scope="module")
def given(medium_dir):
    def read_column_by_id(table_name: str, column_name: str) -> dict:
        arrow_table = pq.read_table(medium_dir / f"{table_name}.parquet")
        return dict(
            sorted(
                zip(
                    arrow_table.column(0).to_pylist(),
                    arrow_table[column_name].to_pylist(),
                )
            )
        )

    return read_column_by_id


def run_job_by_id(job, spark, data_dir) -> dict[int, dict]:
    return {
        next(iter(row.values())): row
        for row in collect_dicts(job(spark, str(data_dir)))
    }


def test_token_checksums_and_offsets_across_multiple_files(spark, medium_dir, given):
    results = run_job_by_id(queries.pack_token_ids, spark, medium_dir)
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    offset = 0
    for doc_id, text in given("documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert list(results[doc_id].values()) == [
            doc_id,
            offset,
            len(ids),
            zlib.crc32(ids.tobytes()),
        ]
        offset += len(ids)


def test_flags_all_documents_containing_benchmark_items(spark, medium_dir, given):
    items = given("benchmark", "text").values()
    texts = given("documents", "text")
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    results = run_job_by_id(queries.flag_benchmark_leaks, spark, medium_dir)
    flagged_ids = {doc_id for doc_id, row in results.items() if row["contaminated"]}
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids - contaminated_ids) <= 2
    )


def test_language_model_beats_baseline_on_held_out_fold(spark, medium_dir):
    results = run_job_by_id(queries.score_with_language_model, spark, medium_dir)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 7 == 2)
        for doc_id, row in results.items()
    )
    assert results[0]["train_tokens"] == sum(
        row["n_tokens"] for row in results.values() if not row["held_out"]
    )
    assert (
        np.mean(
            [
                row["score"] > row["base_score"]
                for row in results.values()
                if row["held_out"]
            ]
        )
        > 0.95
    )


def test_extracted_text_matches_article_content(spark, medium_dir, given):
    results = run_job_by_id(queries.extract_page_texts, spark, medium_dir)
    for page_id, page in given("pages", "html").items():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (results[page_id]["text"], results[page_id]["n_chars"]) == (
            text,
            len(text),
        )


def test_classifier_accuracy_on_held_out_fold(spark, medium_dir, given):
    results = run_job_by_id(queries.classify_quality, spark, medium_dir)
    labels = given("labels", "quality")
    assert (
        np.mean(
            [
                results[doc_id]["predicted"] == label
                for doc_id, label in labels.items()
                if results[doc_id]["held_out"]
            ]
        )
        > 0.97
    )


def test_quality_rules_compute_metrics_and_reject_low_quality_documents(
    spark, medium_dir, given
):
    results = run_job_by_id(queries.apply_quality_rules, spark, medium_dir)
    for doc_id, text in given("documents", "text").items():
        assert (
            tuple(results[doc_id].values())[1:7] == reference_quality_metrics(text)[:6]
        )
    assert (
        np.mean(
            [
                results[doc_id]["kept"] == label
                for doc_id, label in given("labels", "quality").items()
            ]
        )
        > 0.9
    )


def test_source_mix_is_within_tolerance_of_targets(spark, medium_dir):
    result_pdf = queries.mix_sources(spark, str(medium_dir)).toArrow().to_pandas()
    source_totals = result_pdf.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    assert (
        source_totals.target.sum() == pytest.approx(result_pdf["size"].sum())
        and (result_pdf.taken <= 3 * result_pdf["size"]).all()
    )
    np.testing.assert_allclose(source_totals.taken, source_totals.target, rtol=0.06)


def test_line_dedup_keeps_first_occurrences_and_removes_duplicate_long_lines(
    spark, small_dir
):
    def extract_lines(rows: list[dict]) -> list[str]:
        return [
            line
            for row in sorted(rows, key=lambda row: row["doc_id"])
            for line in row["text"].split("\n")
            if line
        ]

    input_lines = extract_lines(
        collect_dicts(read_corpus_table(spark, small_dir, "documents"))
    )
    output_lines = extract_lines(
        collect_dicts(queries.dedup_line_runs(spark, str(small_dir)))
    )
    long_lines = [line for line in output_lines if len(WORD_PATTERN.findall(line)) > 3]
    assert list(dict.fromkeys(output_lines)) == list(
        dict.fromkeys(input_lines)
    ) and len(set(long_lines)) == len(long_lines) < len(input_lines)


def test_near_duplicate_clusters_match_all_pairs_reference(spark, small_dir):
    rows = collect_sorted_tuples(
        read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = ((*row, row[0] != row[1]) for row in reference_duplicate_clusters(rows))
    assert collect_sorted_tuples(
        queries.group_near_duplicates(spark, str(small_dir))
    ) == sort_rows(expected)


def test_pipeline_persists_token_files_and_leaves_no_corpus_copy(
    spark, small_dir, tmp_path
):
    shared_folder = get_shared_folder(spark)
    existing_names = set(shared_folder.names())
    result_df = corpus_pipeline.run(spark, str(small_dir), f"{tmp_path}/tokens")
    stored_df = read_token_ids(spark.newSession(), f"{tmp_path}/tokens")
    assert (
        collect_sorted_tuples(stored_df.select("doc_id", "start", "n_tokens"))
        == collect_sorted_tuples(result_df.drop("ids_crc32"))
        != []
    )
    leftover_dfs = (
        spark.read.parquet(f"{shared_folder.path}/{name}/data")
        for name in set(shared_folder.names()) - existing_names
    )
    assert not any("text" in df.columns for df in leftover_dfs)


def test_each_pipeline_stage_removes_its_injected_rows(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in collect_dicts(read_corpus_table(spark, small_dir, "documents"))
    ]
    high_quality_ids = {
        row["doc_id"]
        for row in collect_dicts(read_corpus_table(spark, small_dir, "labels"))
        if row["quality"]
    }
    texts = [
        text
        for doc_id, text, _ in rows
        if doc_id in high_quality_ids and len(WORD_PATTERN.findall(text)) > 300
    ]
    benchmark_text = read_corpus_table(spark, small_dir, "benchmark").first().text
    injected_rows = [
        (900, "spam " * 200),
        (901, replace_random_words(texts[0], 2, 0)),
        (902, f"{texts[1][:500]} {benchmark_text} {texts[2][:500]}"),
    ]

    docs_df, ids_by_stage = (
        documents(spark, [*rows, *injected_rows, *make_edge_case_rows()]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == documents(spark, []).columns
        docs_df = materialize(stage(spark, docs_df, str(small_dir)))
        ids_by_stage.append(
            sorted(row["doc_id"] for row in collect_dicts(docs_df.select("doc_id")))
        )
    assert [
        [doc_id for doc_id in ids if doc_id >= 900] for ids in ids_by_stage[:3]
    ] == [[901, 902], [902], []]
    assert (
        len(ids_by_stage[2]) > 0.6 * len(rows)
        and set(ids_by_stage[3]) < set(ids_by_stage[2])
        and ids_by_stage[4] == ids_by_stage[3]
    )


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(small_dir / f"{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
