from auditlake.llm.text_digest import compare_neighbours, digest, edited, likeness, write_digest


def join(text, following, own, other):
    return {"after": following, "likeness": likeness(own, other)}


def test_each_text_meets_the_next(frame, words):
    rows = [(7 * k % 101 - 20, words(k % 5)) for k in range(101)]
    got = {r.doc_id: r.after for r in compare_neighbours(frame(rows), join, "after string, likeness double").collect()}
    order = sorted(rows)
    assert got == {i: order[(k + 1) % len(order)][1] for k, (i, _) in enumerate(order)}


def test_odd_tables(frame):
    schema = "after string, likeness double"
    assert compare_neighbours(frame([]), join, schema).collect() == []
    assert [(r.doc_id, r.after) for r in compare_neighbours(frame([(5, None)]), join, schema).collect()] == [(5, "")]
    got = compare_neighbours(frame([(None, "n"), (1, "b"), (1, "a"), (1, "a"), (2, "c")]), join, schema).collect()
    assert sorted((str(r.doc_id), r.after) for r in got) == [("1", "a"), ("1", "b"), ("1", "c"), ("2", "n"), ("None", "a")]


def test_edits_stay_nearer_than_other_texts(words):
    texts = [words(300) for _ in range(20)]
    for a, b in zip(texts, texts[1:], strict=False):
        one, other, half = digest(a), digest(b), digest(edited(a, b))
        assert likeness(one, one) == 1.0 and 0 <= likeness(one, other) < likeness(one, half) < 1
    assert write_digest(digest("")) == write_digest(digest(None))
    assert edited("abcde", "é") == "abcé" and edited("", "x") == ""
