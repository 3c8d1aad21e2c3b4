import hashlib
import re

from auditlake.llm.exact_copies import bucket_directory, exact_copies


def test_matches_grouping_by_text(frame, words):
    texts = [words(5 + k) for k in range(12)]
    rows = [(k, texts[k % 12] if k % 3 else texts[0]) for k in range(200)]
    rows += [(300, None), (301, ""), (302, " "), (303, "\t\n"), (304, " "), (305, texts[1].replace(" ", "\t \n")), (306, words(50_000))]
    normal = {i: re.sub(r"[ \t-\r]+", " ", t or "") for i, t in rows}
    got = {r.doc_id: r for r in exact_copies(frame(rows), capacity=2).collect()}
    assert len(got) == len(rows)
    for i, text in normal.items():
        group = [k for k, t in normal.items() if t == text]
        want = (min(group), len(group), i == min(group), hashlib.sha256(text.encode()).hexdigest())
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


def test_repeated_rows_null_ids_and_empty_table(frame):
    got = exact_copies(frame([(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((str(r.doc_id), r.group_size, r.kept) for r in got) == [("1", 3, False), ("1", 3, True), ("None", 1, True), ("None", 3, False)]
    assert exact_copies(frame([])).collect() == []


def test_full_buckets_are_split(spark):
    keys = spark.range(1000).selectExpr("xxhash64(id) key")
    found = bucket_directory(keys, 50, 1).collect()
    sizes = {}
    for r in keys.selectExpr("shiftrightunsigned(key, 48) slot").collect():
        bucket = next(f.bucket for f in found if f.slot == r.slot)
        assert f"{r.slot:016b}".startswith(bucket)
        sizes[bucket] = sizes.get(bucket, 0) + 1
    assert max(sizes.values()) <= 50 and len({len(b) for b in sizes}) > 1
