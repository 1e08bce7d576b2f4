"""The corpus pipeline stage by stage; the documents are made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark):
    draw = random.Random(2)
    text = lambda n: " ".join("".join(draw.choices(["tion", "the", "ing", "er", "é"], k=3)) for _ in range(n))
    shared, copy = text(120), text(50)
    rows = [(1, copy, "en"), (2, copy, "en"), (3, None, "en"), (4, "12 34", None), (5, text(40) + " " + shared, "en"),
            (6, shared + " " + text(60), None), *((10 + i, text(50), "en") for i in range(10))]
    docs = spark.createDataFrame([(*r, "s", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        seen[name] = {r["doc_id"] for r in docs.collect()}
        if name != "packing":
            assert docs.columns == columns
        if name == "repeated strings":
            texts = {r["doc_id"]: r for r in docs.collect()}
            assert [i for i, r in texts.items() if shared in r["text"]] in ([5], [6])  # one of the two keeps it
            assert all(r["n_chars"] == len(r["text"]) for r in texts.values())
            assert texts[10]["text"] == rows[6][1]
    clean = {1, 5, 6, *range(10, 20)}
    assert seen["language"] == clean | {2}
    assert all(seen[name] == clean for name in list(seen)[1:])


def _through_stages(spark, rows):
    """What every stage leaves of ``(doc_id, text, lang)`` rows: ids and texts, and last the packed pieces."""
    docs = spark.createDataFrame([(*r, "s", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        left.append(docs.collect())
    return left


def _texts(count):
    draw = random.Random(4)
    return [" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(120)) for _ in range(count)]


def test_repeated_rows_and_missing_ids_keep_their_texts(spark):
    twice, one, other, named = _texts(4)
    rows = [(7, twice, "en"), (7, twice, "en"), (None, one, "en"), (None, other, "en"), (None, named, "en"), (9, named, "en"), (None, "12", "en")]
    *texts, packed = _through_stages(spark, rows)
    want = {(7, twice), (None, one), (None, other), (9, named)}
    assert len(texts[0]) == 6
    for left in texts[1:]:
        assert len(left) == 4 and {(r["doc_id"], r["text"]) for r in left} == want
    assert sorted(str(r["doc_id"]) for r in packed) == ["7", "9", "None", "None"]


def test_a_passage_shorter_than_400_bytes_is_kept_once(spark):
    first, second, third = _texts(3)
    draw = random.Random(5)
    passage = " ".join("".join(draw.choices("klmnop", k=4)) for _ in range(55))
    rows = [(1, f"{first}\n{passage}", "en"), (2, f"{second}\n\n{passage} {third}", "en"), (3, f"{third[:200]}\n\tend", "en")]
    *_, texts, _ = _through_stages(spark, rows)
    assert len(passage) < 400
    assert sum(passage in r["text"] for r in texts) == 1
    left = {r["doc_id"]: r["text"] for r in texts}
    assert left[3] == rows[2][1] and left[1].startswith(first) and left[2].startswith(second)


def test_texts_stay_when_no_language_is_named(spark):
    rows = [(1, "one two", None, "s", 7), (2, None, None, "s", 0), (3, "12 34", None, "s", 5), (4, "é", None, "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_odd_tables_pass_through_all_stages(spark):
    """Extra columns with the stages' own names, a very long text, a text all copied, and characters kept whole."""
    long, first, copied = " ".join(_texts(400)), "é�" * 150 + "a" + "é" * 400, "é" * 400
    rows = [(1, long, None, 5), (2, first, "en", 6), (3, copied, "en", 7), (4, "12 " + copied[:-20] + " genuine � sign", "en", 8), (5, None, "en", 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, row_key int").selectExpr("*", "row_key as others", "row_key as document", "'x' as spans")
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs.coalesce(1), ""), "stage")
        assert docs.columns == table.columns
    left = {r["doc_id"]: r for r in docs.collect()}
    assert left[1]["text"] == long and left[1]["lang"] == "en"
    assert left[2]["text"] == first and (left[2]["row_key"], left[2]["document"]) == (6, 6)
    assert 3 not in left and left[4]["text"] == "12  genuine � sign"


def test_an_empty_table_gives_no_sequences(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        nothing = corpus_pipeline.stored(stage(spark, nothing, ""), "stage")
    assert nothing.count() == 0
