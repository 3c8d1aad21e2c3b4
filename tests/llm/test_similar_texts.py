import re

from auditlake.llm.shingles import shingle_sets
from auditlake.llm.similar_texts import SLICE, fewest_matches, similar_texts


def shingles(text, n=5):
    w = re.findall(r"\w+", (text or "").lower())
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def brute(rows, threshold=0.8):
    sets = [(i, shingles(t)) for i, t in rows]
    links = {i: 0 for i, _ in rows}
    near = {i: {i} for i, _ in rows}
    for a, s in sets:
        for b, t in sets:
            if a != b and s and len(s & t) >= threshold * len(s | t) - 1e-9:
                links[a] += 1
                near[a].add(b)
    classes = {}
    for i in sorted(near):
        todo, seen = [i], set()
        while todo:
            k = todo.pop()
            if k not in seen:
                seen.add(k)
                todo.extend(near[k])
        classes[i] = min(seen)
    return {i: (classes[i], links[i]) for i in links}


def test_links_and_classes_match_all_pairs(frame, words):
    base = words(150).split()
    rows = [(k, words(60)) for k in range(30)]
    for k in range(SLICE + 80):  # one group larger than a slice, of texts that differ in up to three words
        changed = list(base)
        for place in range(k % 4):
            changed[(k * 7 + place * 40) % len(base)] = f"w{k}"
        rows.append((1000 + k, " ".join(changed)))
    rows += [(500, rows[3][1]), (501, rows[3][1].upper()), (600, None), (601, ""), (602, "!!"), (603, "one two"), (604, "one  two")]
    rows.append((700, words(20_000)))
    rows.append((701, rows[-1][1] + " end"))
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(frame(rows)).collect()}
    assert got == brute(rows)


def test_repeated_rows_and_empty_table(frame):
    text = "a b c d e f g"
    got = similar_texts(frame([(1, text), (1, text), (None, text), (2, "x y z u v w")])).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == [(1, 1, 1), (1, 1, 1), (2, 2, 0)]
    assert similar_texts(frame([])).collect() == []


def test_no_full_match_is_ever_dropped():
    need = fewest_matches(0.8, 1e-6, 16, 8)
    assert need == sorted(need) and all(m < 16 * (k + 1) for k, m in enumerate(need))


def test_scripts_without_spaces(frame):
    japanese = "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。人間は、理性と良心とを授けられており"
    thai = "มนุษย์ทั้งหลายเกิดมามีอิสระและเสมอภาคกันในเกียรติศักดิ์และสิทธิต่างมีเหตุผลและมโนธรรม"
    rows = [(1, japanese), (2, japanese[:-1] + "う"), (3, thai), (4, thai + "ก"), (5, japanese[:20]), (6, "世"), (7, "")]
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(frame(rows)).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (3, 1), 4: (3, 1), 5: (5, 0), 6: (6, 0), 7: (7, 0)}
    sets = shingle_sets(["a世b c", "a 世 b c", "éa c", "éac"], 2)
    assert len(sets[0]) == 3 and (sets[0] == sets[1]).all() and [len(s) for s in sets[2:]] == [1, 1]
