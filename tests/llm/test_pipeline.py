"""Tests for the corpus pipeline stages, using sample documents plus synthetic bad records."""

import pytest

import corpus_pipeline
from matchlytics.llm.queries import near_duplicate_classes, read
from matchlytics.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def test_each_stage_consumes_previous_stage_output(
    spark, data_root, tmp_path, monkeypatch
):
    sample_df = read(spark, f"{data_root}/sf0.001", "documents")
    reversed_words = (
        sample_df.orderBy(sample_df.n_chars.desc()).first().text.split()[::-1]
    )
    base_text, shared_passage, unique_passage = (
        " ".join(reversed_words[start : start + 200]) for start in (0, 200, 400)
    )
    synthetic_texts = {
        1000: "404 ?!",
        1001: None,
        1002: "",
        1003: shared_passage,
        1004: f"{unique_passage}\n{shared_passage}",
        1005: shared_passage,
        1006: base_text,
        1007: f"{base_text} the",
        None: " ".join(reversed_words * 60),
    }
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in [*synthetic_texts.items(), (1006, base_text)]
    ]
    docs = with_conflicting_columns(sample_df.union(documents(spark, rows)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stage_outputs = {}

    def spy_stage(name, stage):
        def run(*args):
            result_df = materialize(stage(*args))
            assert name == "packing" or result_df.dtypes == docs.dtypes
            stage_outputs[name] = result_df.collect()
            return result_df

        return name, run

    stages = [spy_stage(*named_stage) for named_stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(
        stage_outputs["packing"]
    )

    ids = {
        name: {row.doc_id for row in output} for name, output in stage_outputs.items()
    }
    assert ids["language_id"] == {*range(200), *range(1003, 1008), None}
    assert ids["line_dedup"] - set(range(200)) == {1003, 1004, 1006, 1007, None}
    assert [row.text for row in stage_outputs["line_dedup"] if row.doc_id == 1004] == [
        unique_passage
    ]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert ids["near_dedup"] - set(range(200)) == {1003, 1004, 1006, None}
    assert len(ids["near_dedup"]) == len(stage_outputs["near_dedup"]) > 170
    assert ids["packing"] == ids["mixing"] < ids["near_dedup"]


def test_drops_near_duplicates_after_line_dedup_removes_shared_lines(spark, tmp_path):
    def make_text(seed, *edited_lines):
        lines = [
            f"{generate_text(10 * seed + i, 60)}{' oops' * (i in edited_lines)}"
            for i in range(6)
        ]
        return "\n".join(lines)

    texts = [
        make_text(1),
        make_text(1, 0, 3),
        make_text(1, 5),
        make_text(2, 1),
        make_text(2, 2),
        make_text(2, 4),
    ]
    texts += [make_text(3), f"{make_text(4)}\n{generate_text(30, 60)}", make_text(3, 2)]
    data_dir = str(tmp_path)
    raw_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    raw_df.write.parquet(f"{data_dir}/documents.parquet")
    representatives_df = near_duplicate_classes(spark, data_dir).filter("kept")
    assert sorted(row.doc_id for row in representatives_df.collect()) == [0, 3, 6, 7]

    # Simulate an upstream stage dropping document 3 and ID 8 being reused for a different text.
    input_df = documents(spark, [*enumerate(texts[:8]), (8, make_text(5))]).filter(
        "doc_id <> 3"
    )
    line_deduped_df = materialize(
        corpus_pipeline.fresh_lines(spark, with_conflicting_columns(input_df), data_dir)
    )
    actual = corpus_pipeline.one_of_each_class(
        spark, line_deduped_df, data_dir
    ).collect()
    assert line_deduped_df.count() == 8 and set(actual) < set(line_deduped_df.collect())
    assert sorted(row.doc_id for row in actual) == [0, 4, 6, 7, 8]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_handles_empty_input(spark, stage):
    assert stage(spark, materialize(documents(spark, [])), "").collect() == []
