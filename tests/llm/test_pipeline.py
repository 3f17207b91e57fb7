"""Tests that each pipeline stage removes exactly the content it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from loanloom.llm.bpe import resolve_tokenizer_path
from loanloom.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    generate_text,
)


def write_input_tables(data_dir, rows, toxic_ids, benchmark_items):
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    tables = {
        "documents": {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **{name: pa.nulls(len(rows), pa.string()) for name in ("lang", "source")},
            "n_chars": pa.nulls(len(rows), pa.int64()),
            **{name: pa.nulls(len(rows), pa.string()) for name in CONFLICTING_COLUMNS},
        },
        "labels": {
            "doc_id": pa.array(ids, pa.int64()),
            "toxic": pa.array([int(doc_id in toxic_ids) for doc_id in ids], pa.int32()),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    # All texts are synthetic, including the toxic term.
    toxic_rows = [
        (200 + n, " zorp ".join(generate_words(f"toxic{n}", 4))) for n in range(8)
    ]
    clean_rows = [(100 + n, generate_text(n, 60)) for n in range(40)]
    benchmark_item = generate_text("item", 20)
    words = generate_words(1, 60)
    duplicate_row = (300, clean_rows[0][1])
    shared_line_row = (301, f"{clean_rows[2][1]}\nits own line")
    rewrapped_row = (302, " ".join(words[:30]) + "\n" + " ".join(words[30:]))
    contaminated_row = (303, f"{generate_text('before', 30)} {benchmark_item}")
    rows = [
        *make_edge_case_rows(),
        *clean_rows,
        *toxic_rows,
        duplicate_row,
        shared_line_row,
        rewrapped_row,
        contaminated_row,
    ]
    data_dir = write_input_tables(tmp_path, rows, dict(toxic_rows), [benchmark_item])

    result_df = corpus_pipeline.run(spark, data_dir, output=f"{data_dir}/stages")
    final_rows = [*set(make_edge_case_rows()), *clean_rows, (301, "its own line")]
    expected_by_stage = {
        "toxicity": [row for row in rows if row not in toxic_rows],
        "line_dedup": [
            *make_edge_case_rows(),
            *clean_rows,
            (301, "its own line"),
            rewrapped_row,
            contaminated_row,
        ],
        "minhash_near_dedup": [*final_rows, contaminated_row],
        "benchmark_decontamination": final_rows,
    }
    for stage_name, expected_rows in expected_by_stage.items():
        stage_df = spark.read.parquet(f"{data_dir}/stages/{stage_name}")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert sort_rows(stage_df.select("doc_id", "text")) == sort_rows(
            expected_rows
        ), stage_name
    assert stage_df.where("NOT n_chars <=> length(text)").isEmpty()

    reference = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    assert sort_rows(result_df.select("doc_id", "token_ids")) == sort_rows(
        (doc_id, reference.encode(text or "").ids) for doc_id, text in final_rows
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, [], {}, [])).count()
        == 0
    )
