from auditlake.llm.line_templates import drop_recurring_lines, merge_lines


def test_lines_that_differ_in_a_field_share_a_template():
    lines = ["a b c user ann has now logged in", "a b c user bob has now logged in", "a b c other words stand in this line"]
    assert merge_lines(lines, 3, 0.6) == ["a b c user <*> has now logged in"] * 2 + [lines[2]]


def test_recurring_lines_go(frame, words):
    own = [words(12) for _ in range(30)]
    names = [words(1) for _ in range(30)]
    notice = lambda k: f"Page {k} was printed for {names[k]} by the city office"
    rows = [(k, f"{own[k]}\n\n{notice(k)}\n{own[k]} end") for k in range(30)]
    rows += [(100 + k, own[0] + "\nonly copies") for k in range(20)]  # copies of one text make no line recur
    rows += [(200, None), (201, ""), (202, notice(3)), (203, "\n".join(words(9) for _ in range(3000)))]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(frame(rows)).collect()}
    want = {i: (t, 0) for i, t in rows}
    want |= {k: (f"{own[k]}\n\n{own[k]} end", 1) for k in range(30)} | {202: ("", 1)}
    assert got == want


def test_repeated_rows_and_empty_table(frame):
    got = drop_recurring_lines(frame([(1, "a b"), (1, "a b"), (None, "a b")]), least_documents=2).collect()
    assert sorted((str(r.doc_id), r.text, r.n_dropped) for r in got) == [("1", "a b", 0), ("1", "a b", 0), ("None", "a b", 0)]
    assert drop_recurring_lines(frame([])).collect() == []


def test_white_space_and_digits_are_not_part_of_a_template(frame, words):
    forms = ["see the city  notice no {} today", "see\tthe city notice no {} today ", "see the city notice no x{}y today\r"]
    rows = [(k, f"{words(9)}\n{forms[k % 3].format(k)}") for k in range(12)]
    # A no-break space is part of a word.
    rows += [(50 + k, f"{words(9)}\nsee the city notice no b\u00a0{k} today") for k in range(3)] + [(60, " "), (61, " \t")]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(frame(rows)).collect()}
    assert got == {i: (t.split("\n")[0], 1) if i < 60 else (t, 0) for i, t in rows}


def test_long_lines_stay_in_one_of_two_texts(frame, words):
    passage, short = words(60), words(20)
    numbers = [" ".join(str(k * j) for j in range(60)) for k in (3, 7)]
    rows = [(k, f"{words(9)}\n{passage}\n{short}\n{numbers[k % 2]}") for k in range(3)]
    rows += [(10, rows[0][1]), (20, words(9) + "\n" + words(60))]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(frame(rows)).collect()}
    without = {i: (t.replace(passage + "\n", ""), 1) for i, t in rows}
    whole = {i for i, t in rows if got[i] == (t, 0)}
    assert whole in ({0, 10, 20}, {1, 20}, {2, 20})
    assert all(got[i] == without[i] for i, _ in rows if i not in whole)
