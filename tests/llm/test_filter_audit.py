"""The filter audit against a plain loop over documents and orders."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from wxspark.llm.queries import filter_orders


def write_tables(spark, folder, documents, labels):
    spark.createDataFrame(documents, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def expected(documents, labels):
    quality = {i: (good == 1, toxic == 1) for i, good, toxic in labels}
    fails, out = [], {}
    for i, text, source in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (other or "") == text for j, other, _ in documents),
        }
        fails.append((source or "", {x for x in failed if failed[x]}, quality.get(i, (False, False))))
    for part in {part for part, *_ in fails}:
        own = [x for x in fails if x[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for k, name in enumerate(order):
                before = set(order[:k])
                removed = [x for x in own if name in x[1] and not x[1] & before]
                shapley[name] += len(removed)
                out[part, "".join(order), k + 1] = [
                    sum(not x[1] & {*before, name} for x in own), len(removed), sum(name in x[1] and bool(x[1] & before) for x in own),
                    sum(x[1] == {name} for x in own), sum(x[2][0] for x in removed), sum(x[2][1] for x in removed),
                ]
        for (other, order, k), row in out.items():
            if other == part:
                row.append(shapley[order[k - 1]])
    return out


def test_counts_equal_those_of_a_plain_loop(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [long, long, None, "", "la " * 70, "LOUD " + long, "LOUD " * 20, f"{long} 5 % | x", "é\x0b" * 50 + "\x1c", long, "漢字 " * 60, "#"]
    documents = [(i, text, ["web", None, "", "books"][i % 4]) for i, text in enumerate(texts)]
    documents += [(3, "repeated id", "web"), (3, "repeated id", "web"), (None, long, "web"), (40, long + "\n", "web"), (41, long + "\n", "odd")]
    labels = [(0, 1, 0), (1, 1, 1), (4, 0, 1), (5, 1, None), (9, None, 1), (99, 1, 1)]
    write_tables(spark, tmp_path, documents, labels)
    got = {tuple(row[:3]): list(row[3:]) for row in filter_orders(spark, str(tmp_path)).collect()}
    assert got == expected(documents, labels)


def test_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert filter_orders(spark, str(tmp_path)).count() == 0
