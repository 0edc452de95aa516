"""Full-text search against a plain computation on made-up texts."""

import math

from pyspark.sql import functions as F

from kbspark.operators.word_search import best_matches


def test_a_common_word_does_not_pair_all_questions_with_all_texts(spark):
    texts = {f"t{n:03}": "common " * (n % 3 + 1) + f"Word{n % 7} end" for n in range(200)} | {"none": "..."}
    questions = {n: f"common, word{n}?" for n in range(9)} | {99: "unknown"}
    bags = {key: text.lower().split() for key, text in texts.items() if key != "none"}
    mean = sum(map(len, bags.values())) / len(bags)

    def score(question, bag):
        total = 0.0
        for word in ("common", f"word{question}"):
            n, f = sum(word in b for b in bags.values()), bag.count(word)
            total += math.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(bag) / mean))
        return round(total, 6)

    want = {(q, rank, key) for q in range(9) for rank, (_, key) in enumerate(sorted((-score(q, bag), key) for key, bag in bags.items())[:5], 1)}
    found = best_matches(
        spark.createDataFrame(list(texts.items()), "path string, text string").repartition(4),
        spark.createDataFrame(list(questions.items()), "question bigint, text string"), "path", "question", k=5,
    )
    assert {(r.question, r.rank, r.path) for r in found.collect()} == want
    # The one join finds how rare the asked words are; texts meet questions in the cells alone.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join" in line for line in plan.splitlines()) == 1 and "CoGroups" in plan
    assert found.groupBy("question").agg(F.max("rank").alias("n")).where("n > 5").isEmpty()
