"""Test that each corpus pipeline stage removes only the content it targets."""

import pytest

import corpus_pipeline
from tests.compare import collect_by_key
from tests.llm.texts import (
    replace_words,
    load_reference_tokenizer,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillwatch.llm.queries import WORD_TOKENIZER
from tillwatch.llm.tasks import checkpoint_to_storage

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "document",
    "class_id",
    "row",
    "rest",
    "n_removed",
    "contaminated",
)
PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 25)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = table(spark, [(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    texts = {n: generate_text(n, 100_000 if n == 9 else 150) for n in range(10)}
    texts |= {10: None, 11: "", 12: "12 345", 13: "μια εντελώς άγνωστη γραφή"}
    texts |= {20: texts[0], 21: replace_words(texts[1], 70)}
    texts |= {
        30: f"{generate_text(30, 90)}<{PASSAGE}>",
        31: f"[{PASSAGE}]{generate_text(31, 90)}",
        32: PASSAGE,
    }
    texts |= {40: f"{generate_text(40, 90)} {replace_words(ITEM, 6, 13, 20)}"}
    rows = [
        (n, text, "aa" if n < 9 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    docs = source_df = with_conflicting_columns(
        table(spark, [*rows, rows[2]], DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    )

    *filter_stages, (_, tokenize) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, ({10, 11, 12, 13}, {20, 21}, {32}, {40}), strict=True
    ):
        docs = checkpoint_to_storage(stage(spark, docs, folder))
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        assert docs.dtypes == source_df.dtypes
        assert {row.doc_id for row in docs.collect()} == texts.keys()

    texts = {n: text.replace(PASSAGE, "") for n, text in texts.items()}
    assert collect_by_key(docs, "doc_id", "text", "n_chars") == {
        n: (t, len(t)) for n, t in texts.items()
    }
    assert docs.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        ("clash",) * len(CONFLICTING_COLUMNS)
    ]
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    expected = {
        n: reference.encode(text, add_special_tokens=False).ids
        for n, text in texts.items()
    }
    assert (
        collect_by_key(tokenize(spark, docs, folder), "doc_id", "token_ids") == expected
    )


def test_stages_after_language_id_preserve_null_rows(spark, folder):
    docs = table(
        spark, [(None,) * 5, (None,) * 5, (1, "", None, None, None)], DOCUMENTS_SCHEMA
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES[1:]:
        docs = checkpoint_to_storage(stage(spark, docs, folder))
    assert [row.n_tokens for row in docs.collect()] == [0, 0, 0]


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
