from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starforge.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from starforge.session import materialize_as_parquet
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 25)


def write_corpus(spark, data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, target):
    texts = {
        1: f"{generate_text(1)}\n{PASSAGE}",
        2: "too short",
        3: f"{generate_text(1)}\n{PASSAGE}",
        4: f"{PASSAGE}\n{generate_text(4)}",
        5: generate_text(4) + " more",
        6: f"{generate_text(6)} {ITEM}",
        7: None,
        8: "",
        None: generate_text(9, 40_000),
    }
    rows = [
        (doc_id, text, None, "site", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA),
        "key kept leaks ids n_lines_removed",
    )
    write_corpus(spark, target, docs)
    expected_ids_by_stage = {
        "quality_rules": [1, 1, 3, 4, 5, 6, None],
        "line_dedup": [1, 1, 4, 5, 6, None],
        "near_dedup": [1, 4, 6, None],
        "decontamination": [1, 4, None],
    }
    df = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize_as_parquet(stage(spark, df, target))
        assert df.dtypes == docs.dtypes
        assert Counter(row.doc_id for row in df.collect()) == Counter(
            expected_ids_by_stage[name]
        )
        assert df.filter("n_chars != length(text)").isEmpty()

    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    encoded = corpus_pipeline.encode(spark, df, target).collect()
    expected_texts = {1: texts[1], 4: generate_text(4), None: texts[None]}
    assert {row.doc_id: row.ids for row in encoded} == {
        doc_id: reference_tokenizer.encode(text, add_eos=True)
        for doc_id, text in expected_texts.items()
    }
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in encoded)


@pytest.mark.parametrize("count", [0, 30])
def test_retains_all_clean_documents(spark, target, count):
    write_corpus(
        spark,
        target,
        table(
            spark,
            [(n, generate_text(n), "xx", f"s{n % 3}", None) for n in range(count)],
            DOCUMENTS_SCHEMA,
        ),
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, target).collect()
    ) == list(range(count))
