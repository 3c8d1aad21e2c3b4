import random
import re

import numpy as np
import pytest

from auditlake.llm import repeated_passages as passages


def expected(rows, width):
    """Kept words, number of words and of removed ones of each text, from all windows of all texts."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    starts = {}
    for k, words in enumerate(split):
        for at in range(len(words) - width + 1):
            starts.setdefault(tuple(words[at : at + width]), []).append((k, at))
    gone = [set() for _ in split]
    for found in starts.values():
        if len(found) > 1:
            for k, at in found:
                gone[k].update(range(at, at + width))
    kept = [" ".join(w for i, w in enumerate(words) if i not in gone[k]) for k, words in enumerate(split)]
    return sorted(((rows[k][0], kept[k], len(words), len(gone[k])) for k, words in enumerate(split)), key=str)


def got(df):
    assert df.columns == ["doc_id", "text", "n_words", "n_removed"]
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("cells", [8, 1 << 28])
def test_matches_windows_compared_one_by_one(frame, words, cells):
    shared, copy, draw = words(60), words(300), random.Random(4)
    rows = [(k, words(draw.randint(1, 200))) for k in range(60)]
    rows += [(100 + k, f"{words(k)}\n{shared}\t {words(9)}") for k in range(8)]
    rows += [(200, copy), (201, copy), (202, copy + " end"), (203, " ".join(copy.split()[100:135])), (204, " ".join(copy.split()[100:134]))]
    rows += [(300, "a " * 50), (301, "b c d " * 40), (302, "a b " * 36), (303, f"{'x' * 70} " * 36), (304, "ä😀 " + words(3000))]
    rows += [(400, None), (401, ""), (402, " \n"), (None, words(40)), (403, words(50)), (403, words(50))]
    assert got(passages.drop_repeated_passages(frame(rows), cells=cells)) == expected(rows, 35)


def test_shorter_windows(frame, words):
    rows = [(k, words(80)) for k in range(40)] + [(50, "x y " + words(20)), (51, "x y " + words(20))]
    rows += [(60 + k, rows[k][1][30:]) for k in range(5)]
    assert got(passages.drop_repeated_passages(frame(rows), width=12)) == expected(rows, 12)


def test_repeated_rows_are_copies_and_empty_table(frame, words):
    text = words(40)
    assert got(passages.drop_repeated_passages(frame([(1, text)] * 5))) == [(1, "", 40, 40)] * 5
    assert got(passages.drop_repeated_passages(frame([]))) == []


def test_words_that_differ_late_have_other_hashes():
    made = ["x" * 64 + a + "y" * 63 + b for a, b in (("a", "b"), ("b", "a"))]
    hashes, counts = passages.word_hashes([" ".join(made), None, "a"])
    assert counts.tolist() == [2, 0, 1] and len(np.unique(hashes[0])) == len(np.unique(hashes[1])) == 3


def test_folding_a_sketch_keeps_every_hit():
    bits = np.zeros((2, 1 << 12), np.uint8)
    hits = np.random.RandomState(1).randint(0, 8 << 12, 40)
    for row in bits:
        np.bitwise_or.at(row, hits >> 3, (128 >> (hits & 7)).astype(np.uint8))
    small = passages.folded(bits)
    width = small.shape[1] * 8
    assert width < 8 << 12 and all(row[h % width >> 3] & 128 >> (h & 7) for row in small for h in hits)
