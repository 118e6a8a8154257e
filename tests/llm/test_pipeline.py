"""Test end to end that each pipeline stage applies its filter and clean documents pass through unchanged."""

from pathlib import Path

import corpus_pipeline
from cardsift.schemas import BIGINT, STRING, build_schema
from cardsift.sources import scratch
from tests.llm.support import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import values


def test_each_stage_removes_expected_content(
    spark, tmp_path: Path, monkeypatch, plain_ids
):
    footer = generate_text(15, "footer")
    benchmark_item = generate_text(25, "item")
    rows = [
        (1, f"{generate_text(200, 1)}\n{footer}"),
        (2, f"{generate_text(200, 2)}\n{footer}"),
        (3, "spam " * 100),
        (4, f"{generate_text(200, 1)}\n{footer}"),
        (5, apply_random_edits(generate_text(200, 2), 2, 5)),
        (6, f"{generate_text(100, 6)} {benchmark_item} {generate_text(100, -6)}"),
        *make_edge_case_rows(),
    ]
    schema = build_schema(
        doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
    )
    docs_df = table(spark, rows, schema)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    table(
        spark, [(1, benchmark_item)], build_schema(item_id=BIGINT, text=STRING)
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    stage_inputs = []

    def capture_input(stage):
        return lambda session, df, data_dir: stage_inputs.append(df) or stage(
            session, df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))

    assert all(df.dtypes == docs_df.dtypes for df in stage_inputs)
    assert [
        [doc_id for (doc_id,) in values(df, "doc_id")] for df in stage_inputs[1:]
    ] == [
        [None, 1, 2, 4, 5, 6, 9004, 9007, 9007],
        [1, 2, 5, 6, 9004, 9007],
        [1, 2, 6, 9004, 9007],
        [1, 2, 9004, 9007],
    ]
    expected_texts = {
        1: rows[0][1],
        2: generate_text(200, 2),
        9004: generate_text(30_000, "long"),
        9007: generate_text(70, "twice"),
    }
    assert values(stage_inputs[-1], "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert values(pieces_df.groupBy("doc_id").sum("length")) == [
        (doc_id, len(plain_ids(text)) + 1) for doc_id, text in expected_texts.items()
    ]
    # Only stage and operator outputs remain in the scratch directory.
    assert len(list((tmp_path / "shared").iterdir())) == 9
