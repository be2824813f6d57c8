import pytest

from corpus_pipeline import STAGES, run
from fundgauge.llm.documents import read_documents
from fundgauge.session import written
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def stage_results(spark, sample_dir):
    sample = collect_sorted_tuples(
        read_documents(spark, sample_dir), "text", "lang", "source"
    )
    clean_rows = list(
        {row[0][:200]: row for row in sample if len(row[0]) > 1500}.values()
    )[::6]
    text, *labels = clean_rows[0]
    injected_records = [
        (900, text, *labels),
        (901, text + " more", *labels),
        (902, "12 34 !", *labels),
    ]
    records = [(100 + index, *row) for index, row in enumerate(clean_rows)]
    results = {
        "input": make_documents_df(
            spark,
            records + injected_records + make_edge_case_documents(),
            clashing=True,
        )
    }
    docs_df = results["input"]
    for name, stage in STAGES:
        docs_df = results[name] = written(stage(spark, docs_df, sample_dir))
    return results


def test_each_filter_drops_only_expected_documents(stage_results):
    def get_doc_ids(stage_name):
        return {
            doc_id
            for (doc_id,) in collect_sorted_tuples(stage_results[stage_name], "doc_id")
        }

    assert get_doc_ids("input") - get_doc_ids("language_id") == {2, 3, 4, 902}
    assert get_doc_ids("language_id") - get_doc_ids("exact_dedup") == {1, 100}
    assert get_doc_ids("exact_dedup") - get_doc_ids("near_dedup") == {901}
    assert get_doc_ids("mix_sources") <= get_doc_ids("near_dedup")


def test_intermediate_stages_preserve_schema(stage_results):
    *upstream_dfs, _ = stage_results.values()
    assert all(df.dtypes == upstream_dfs[0].dtypes for df in upstream_dfs)


def test_every_mixed_row_is_encoded_losslessly(stage_results):
    mixed_ids = collect_sorted_tuples(stage_results["mix_sources"], "doc_id")
    assert len(mixed_ids) > len(set(mixed_ids))
    assert (
        collect_sorted_tuples(
            stage_results["bpe_encode"].filter("is_lossless"), "doc_id"
        )
        == mixed_ids
    )


def test_empty_table(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).isEmpty()
