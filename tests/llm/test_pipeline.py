"""End-to-end pipeline test on synthetic documents, and empty-input tests for every query."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import collect_sorted, read_sample_table, unpack
from tiffin.llm import queries
from tiffin.session import materialize

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne"],
    "bb": ["schr", "üpf", "zwe", "ach", "ung"],
}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, removed int"


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def test_each_stage_handles_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [(lang, generate_text(rng, lang, 200)) for lang in ["aa", "bb"] * 10]
    first_text = clean_docs[0][1]
    unique_prefix = generate_text(rng, "aa", 150)
    passage = " ".join(clean_docs[2][1].split()[20:90])
    dirty_docs = [
        (None, generate_text(rng, "bb", 80)),
        ("aa", f"{unique_prefix} {passage}"),
        # Dummy password, not a real credential.
        ("aa", "kalo password=made-up-for-this-test mitu"),
        ("aa", passage),
        ("aa", first_text),
        ("aa", f"{first_text} kaka"),
        ("aa", "12 34"),
        (None, None),
    ]
    rows = [
        (doc_id, text, lang, None, text and len(text), 7, 8)
        for doc_id, (lang, text) in enumerate(clean_docs + dirty_docs)
    ]
    source_df = spark.createDataFrame(rows + rows[5:6], DOCUMENT_SCHEMA)
    source_df.write.parquet(str(tmp_path / "documents.parquet"))

    docs, row_counts = source_df, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == source_df.dtypes
        row_counts.append(docs.count())
    assert row_counts == [27, 24, 23, 23]
    cleaned_rows = collect_sorted(docs)
    assert [tuple(row) for row in cleaned_rows[:21]] == rows[:21]
    assert [row.text for row in cleaned_rows[21:]] == [
        f"{unique_prefix} ",
        "kalo password=[SECRET] mitu",
    ]
    assert all(row.n_chars == len(row.text) for row in cleaned_rows)

    ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc[piece.doc_id] += unpack(piece.ids)
    tokenizer = Tokenizer.from_str(queries.load_training_encoder().definition)
    assert ids_by_doc == {
        row.doc_id: [*tokenizer.encode(row.text).ids, 2] for row in cleaned_rows
    }


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "pages"):
        read_sample_table(spark, name).limit(0).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_neighbours,
        queries.quality_verdicts,
        queries.packed_pieces,
        queries.texts_without_repeats,
        queries.copy_classes,
        queries.predicted_languages,
        queries.stored_tokens,
        queries.bpe_round_trip,
        queries.page_texts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
