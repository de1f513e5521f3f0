"""End-to-end tests for each stage of the corpus pipeline. All low-quality text is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    preserves_extra_columns,
    create_edge_case_df,
    random_text,
    collect_rows,
)

ITEM = random_text("item", 20)
FOOTER = random_text("footer", 12)


def write_side_tables(data_dir, labels):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels = pa.table([list(labels), list(labels.values())], schema=schema)
    pq.write_table(labels, data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )


def test_each_stage_removes_expected_documents(session, tmp_path):
    story_words = random_text("story", 120).split()
    texts = {row: random_text(row, 50) for row in range(30)}
    texts |= {
        row: random_text(row, 50).upper().replace(" ", "!! ") for row in range(30, 45)
    }
    texts |= {row: f"{random_text(row, 50)}\n{FOOTER}" for row in (50, 51)} | {
        52: texts[0]
    }
    texts |= {
        60: " ".join(story_words),
        61: " ".join(story_words[:60]) + "\n" + " ".join(story_words[60:]),
    }
    texts |= {70: f"{random_text(70, 50)} {ITEM}"}
    write_side_tables(tmp_path, {row: int(row < 30) for row in range(40)})
    docs_df = create_documents_df(session, texts.items()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    remaining_ids = set(texts)
    removed_ids_per_stage = [range(30, 45), [52], [61], [70], []]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_per_stage, strict=True
    ):
        stage(session, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, session.read.parquet(str(tmp_path / name))
        rows_by_id = {row["doc_id"]: row for row in collect_rows(docs_df)}
        remaining_ids -= set(removed_ids)
        assert set(rows_by_id) == remaining_ids, name
        if name != "packing":
            assert docs_df.dtypes == input_df.dtypes
            assert all(
                row["n_chars"] == len(row["text"]) for row in rows_by_id.values()
            )
            assert rows_by_id[50]["text"] == texts[50]
            assert (FOOTER in rows_by_id[51]["text"]) == (name == "quality")


def test_all_stages_handle_edge_case_rows(session, tmp_path):
    write_side_tables(tmp_path, {})
    docs_df = create_edge_case_df(session, "document", "score", "kept_lines", "spans")
    for name, stage in corpus_pipeline.STAGES:
        assert (
            preserves_extra_columns(collect_rows(docs_df.drop("text")))
            and docs_df.columns[-1] == "spans"
        )
        stage(session, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = session.read.parquet(str(tmp_path / name))
    assert {row["doc_id"] for row in collect_rows(docs_df)} == {1, 3, 4, 6, None, -7, 8}


def test_empty_corpus_returns_no_pieces(session, tmp_path):
    write_side_tables(tmp_path, {})
    create_documents_df(session, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(corpus_pipeline.run(session, str(tmp_path))) == []
