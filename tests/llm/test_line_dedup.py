"""Repeated lines against all pairs of lines, crowded templates among them."""

import random

import pytest

from tallyrig.llm import line_dedup

LETTERS = "abcdefghijklmnopqrstuvwxyz "


def made_up(r: random.Random, n: int) -> str:
    return "".join(r.choices(LETTERS[:-1], k=n))


def shingles(line: str) -> set[str]:
    return {line[i:i + 8] for i in range(max(len(line) - 7, 1))}


def kept_by_all_pairs(lines: list[str]) -> set[int]:
    """The first line of every group of lines connected by a Jaccard similarity of 0.8."""
    sets = [shingles(x.strip().lower()) for x in lines]
    root = list(range(len(lines)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if 10 * len(a & sets[j]) >= 8 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i for i in range(len(lines)) if find(i) == i}


def kept(spark, lines: list[str]) -> set[int]:
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return {r.doc_id for r in line_dedup.drop_repeated_lines(docs).collect() if r.text}


@pytest.mark.parametrize("template, common", [(264, 7), (238, 35)])  # pairs 82 % alike among lines 78 % alike, 83 % among 65 %
def test_near_copies_within_a_crowded_template(spark, template, common):
    r = random.Random(template)
    shared, lines = made_up(r, template), []
    for _ in range(200):
        pair = shared + made_up(r, common)
        lines += [pair + made_up(r, 300 - len(pair)) for _ in range(2)]
    assert len(kept(spark, lines)) <= 200 + 0.05 * 200  # 200 of the 400 lines go, or nearly so
    assert len(kept_by_all_pairs(lines)) == 200


def test_near_copies_whose_every_part_stands_in_shorter_lines(spark):
    r = random.Random(5)
    whole = made_up(r, 260)
    parts = [whole] + [whole[at:at + 60] for at in range(0, 250, 50)]
    lines = [part + made_up(r, 3) for part in parts for _ in range(40)]
    wanted = kept_by_all_pairs(lines)
    assert len(wanted) == len(parts)
    assert wanted <= kept(spark, lines) and len(kept(spark, lines) - wanted) <= 0.02 * (len(lines) - len(wanted))


def test_short_lines_that_differ_at_the_start(spark):
    r = random.Random(2)
    lines = [f"{mark}) {body}" for body in (made_up(r, r.choice([14, 20, 40])) for _ in range(60)) for mark in "abcd"]
    wanted = kept_by_all_pairs(lines)
    assert wanted <= kept(spark, lines) and len(kept(spark, lines) - wanted) <= 0.05 * (len(lines) - len(wanted))


def test_edited_copies_equal_all_pairs(spark):
    r = random.Random(3)
    lines = []
    for _ in range(40):
        base = "".join(r.choices(LETTERS, k=r.choice([5, 30, 200])))
        for _ in range(r.choice([1, 3, 30])):
            at = r.randrange(len(base))
            lines.append(base[:at] + made_up(r, r.choice([0, 1, 9])) + base[at:])
    wanted = kept_by_all_pairs(lines)
    assert wanted <= kept(spark, lines) and len(kept(spark, lines) - wanted) <= 0.02 * (len(lines) - len(wanted))


def test_blank_lines_stay_and_any_column_name_goes(spark):
    text = "the first line\r\n\r\n\t\nThe First Line  \r\n\r\n \nlast"
    docs = spark.createDataFrame([(1, text, 7, "x", 2), (2, "last\n\nlast\nnew", 8, "y", 3), (3, None, 9, None, 4)],
                                 "doc_id long, text string, removed int, `a.b` string, row int")
    rows = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, "the first line\r\n\r\n\t\n\r\n \nlast", 7, "x", 2), (2, "\nnew", 8, "y", 3), (3, None, 9, None, 4)]
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns


def test_a_very_long_line(spark):
    r = random.Random(4)
    line = made_up(r, 150_000)
    docs = spark.createDataFrame([(1, line), (2, line[:70_000] + "other" + line[70_000:]), (3, line[:100_000])], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(docs).collect() if r.text} == {1, 3}


def test_edited_copies_of_one_line_are_linked_without_pairing_them_all(spark, monkeypatch):
    r = random.Random(6)
    whole = made_up(r, 200)
    lines = [whole[:at] + made_up(r, 1) + whole[at + 1:] for at in range(200) for _ in range(2)]
    label, links = line_dedup.component_labels, []
    monkeypatch.setattr(line_dedup, "component_labels", lambda edges: links.append(edges.count()) or label(edges))
    assert kept(spark, lines) == {0}
    assert sum(links) <= 8 * len(lines)


def test_rarest_shingles_connect_what_all_pairs_connect(spark):
    r = random.Random(7)
    template, lines = made_up(r, 160), []
    for _ in range(60):
        start = r.choice([0, 0, 8, 20])
        base = template[start:] + made_up(r, r.choice([0, 15, 60]))
        lines += [base + made_up(r, r.choice([1, 6, 12])) for _ in range(3)]
    texts = spark.createDataFrame([(n, line, n, len(shingles(line))) for n, line in enumerate(lines)], "id long, line string, part long, size int")
    labels = line_dedup.component_labels(line_dedup._similar(line_dedup._crowded_pairs(texts).distinct(), texts)).collect()
    assert set(range(len(lines))) - {x.node for x in labels if x.node != x.component} == kept_by_all_pairs(lines)
