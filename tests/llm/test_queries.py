"""Tests for the built-in queries and the corpus pipeline on the bundled tables."""

import re
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from modelyard.llm import decontamination, queries
from modelyard.llm.segmentation import decode_pieces
from modelyard.runtime import materialize
from tests.brute_force import read
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.examples import generate_text


@pytest.fixture(scope="module")
def small(data_folder) -> str:
    return str(data_folder / "sf0.001")


def test_maximal_chats_match_reference_sql(spark, tables):
    actual = queries.maximal_chats(spark, tables).toArrow()
    assert_same_rows(actual, run_sql(queries.MAXIMAL_CHATS_SQL, tables))


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.secret_findings, queries.personal_data_findings],
)
def test_rule_and_scan_queries_have_projection_only_plans(spark, small, capsys, query):
    query(spark, small).explain("formatted")
    operators = set(re.findall(r"(?m)^\(\d+\) (\w+)", capsys.readouterr().out))
    assert operators == {"Scan", "ColumnarToRow", "Project"}


def test_quality_verdicts_match_labels(spark, tables):
    verdicts = (
        queries.quality_verdicts(spark, tables).toPandas().merge(read(tables, "labels"))
    )
    assert verdicts.query("quality == 1 and not base_failed").kept.all()
    assert verdicts.query("quality == 0").kept.mean() < 0.05


def test_neural_model_outperforms_count_baseline_on_held_out_documents(spark, small):
    scored = queries.document_likelihoods(spark, small).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in scored.doc_id
    ]
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert scored.query("held_out").eval("score > base_score").mean() > 0.8


def test_pipeline_applies_every_stage(spark, tables):
    encoded_df = corpus_pipeline.run(spark, tables).selectExpr(
        "doc_id", "samples[0].ids AS ids"
    )
    decoded = pd.Series(dict(decode_pieces(encoded_df, queries.PIECE_MODEL).collect()))
    texts = read(tables, "documents").set_index("doc_id").text
    benchmark_items = read(tables, "benchmark").text
    filtered_texts = texts[
        queries.quality_verdicts(spark, tables).toPandas().query("kept").doc_id
    ]
    deduplicated_ids = {
        root for *_, root in brute_force.find_near_duplicates(filtered_texts.to_dict())
    }
    clean_ids = {
        doc_id
        for doc_id in deduplicated_ids
        if not any(item in texts[doc_id] for item in benchmark_items)
    }
    assert set(decoded.index) == clean_ids and len(clean_ids) < len(
        deduplicated_ids
    ) < len(filtered_texts) < len(texts)
    is_masked = decoded.str.contains(r"\[(?:EMAIL|IP|CARD|PHONE)\]")
    assert is_masked.any() and not decoded.str.contains("@").any()
    assert decoded[~is_masked].to_dict().items() <= texts.to_dict().items()


def test_pipeline_fits_latent_space_on_all_documents(
    spark, docs, frame, tmp_path, monkeypatch
):
    def spy_fit(df, *args):
        fit_row_counts.append(df.count())
        return original_fit(df, *args)

    original_fit = decontamination.fit_latent_space
    fit_row_counts = []
    item_text = generate_text(40, 0)
    monkeypatch.setattr(decontamination, "fit_latent_space", spy_fit)
    frame("item_id bigint, text string", [(0, item_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    corpus_df = docs(
        [
            (0, item_text),
            *((doc_id, f"topic{doc_id} " * 10_000) for doc_id in range(1, 60)),
        ]
    )
    decontaminated_df = corpus_pipeline.decontaminate(
        spark, corpus_df, str(tmp_path)
    ).select("doc_id")
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == list(
        range(1, 60)
    )
    assert fit_row_counts == [60 + 1]


def test_every_stage_handles_edge_case_rows(spark, small, odd_docs):
    df = odd_docs.selectExpr("*", "0L AS n_chars")
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        assert (cleaned_df := materialize(stage(spark, df, small))).dtypes == df.dtypes
        df = cleaned_df
    assert df.where("n_chars != length(text)").isEmpty()
    round_tripped_df = (
        encode(spark, df, small).where("round_trips").sort("doc_id").select("doc_id")
    )
    assert [row.doc_id for row in round_tripped_df.collect()] == [None, 4, 5, 5, 7]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, small, docs, name, stage):
    assert stage(spark, docs([]), small).collect() == []
