"""Stages of the corpus pipeline on small made-up tables with missing labels and ids."""

import sentencepiece

import corpus_pipeline
from jobsift.llm.piece_encoding import model_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_unlabelled_documents_stay(spark):
    rows = [(1, "a plain text", None), (2, None, None), (3, "12 !", None), (4, "слово", None), (5, "", None)]
    docs = spark.createDataFrame([(*r, "web", 0) for r in rows], SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {(r.doc_id, r.text, r.lang) for r in kept} == {rows[0], rows[3]}


def test_near_duplicates_with_missing_and_repeated_ids(spark, tmp_path):
    texts = {k: " ".join(f"{k}{i}" for i in range(30)) for k in "abcde"}
    rows = [(7, "a"), (7, "a"), (None, "b"), (None, "c"), (5, "c"), (9, "d"), (2, "d"), (9, "e"), (None, "b")]
    spark.createDataFrame([(i, texts[k], k, "web", 0) for i, k in rows], SCHEMA).repartition(3).write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert sorted((r.lang, r.doc_id) for r in kept) == [("a", 7), ("b", None), ("c", 5), ("d", 2), ("e", 9)]


def test_documents_without_text_left_go(spark, tmp_path):
    """Made-up documents that share one line, or are a benchmark passage and white space."""
    line = "a line of more than forty characters that all of them hold"
    rows = [(i, f"{line}\n\t" if i < 5 else f"{line}\nown {i}", "en", "web", 0) for i in range(7)] + [(9, "\n \t\n", "en", "web", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_common_lines(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert {(r.doc_id, r.text, r.n_chars) for r in kept} == {(5, "own 5", 5), (6, f"{line}\nown 6", len(line) + 6)}
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, f"{passage}\n\n", "en", "web", 0), (2, f"before {passage} after", "en", "web", 0), (3, "clean", "en", "web", 0)], SCHEMA)
    left = {r.doc_id: r.text for r in corpus_pipeline.remove_benchmark(spark, docs, str(tmp_path)).collect()}
    assert left.keys() == {2, 3} and left[3] == "clean" and "w5" not in left[2] and left[2].startswith("before")


def test_tokens_of_each_document(spark):
    """The ids equal those of the sentencepiece library, with an end id; texts without content have that alone."""
    texts = {1: "A plain sentence, twice.", 2: None, 3: "", 4: "  two  spaces\n\tand a tab ", 5: "é 漢 😀 </s>", 6: "A plain sentence, twice."}
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in texts.items()] + [(None, "no id", None, None, None)], SCHEMA)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    expected = {i: library.encode(t or "", add_eos=True) for i, t in [*texts.items(), (None, "no id")]}
    found = corpus_pipeline.encode(spark, docs, "").collect()
    assert len(found) == len(expected) and {r.doc_id: r.token_ids for r in found} == expected
    assert all(r.n_tokens == len(r.token_ids) for r in found)
    assert len(expected[2]) == len(expected[3]) == 1
