"""The classifier chain on documents made up for the test, most of them not labelled."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm.toxicity import train, with_probabilities


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(6)
    plain, rude, sloppy = ([f"{kind}{k}" for k in range(n)] for kind, n in (("word", 300), ("rude", 12), ("junk", 12)))
    rows, labels = [], []
    for k in range(900):
        bad, poor = rng.random() < 0.3, rng.random() < 0.4
        words = rng.choices(plain, k=50) + rng.choices(rude, k=4) * bad + rng.choices(sloppy, k=4) * poor
        rng.shuffle(words)
        rows.append((k, " ".join(words), float(bad)))
        if k < 500:
            labels.append((k, int(poor), int(bad)))
    rows += [(900, None, 0.0), (901, "", 0.0), (None, "word1", 0.0)]
    rows += [(3, "zz repeated id", 0.0)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, p_toxic double")
    known = spark.createDataFrame([*labels, (None, 1, 1), (700, None, 1)], "doc_id long, poor int, toxic int")
    chain = train(docs, known, ("poor", "toxic"))
    scored = with_probabilities(docs.withColumnRenamed("p_toxic", "truth"), chain)
    assert scored.count() == len(rows)
    wrong = scored.where((F.col("doc_id") >= 500) & ((F.col("p_toxic") > 0.5) != (F.col("truth") > 0.5))).count()
    assert wrong <= 8
    untaught = with_probabilities(docs, train(docs, known.limit(0), ("poor", "toxic")))
    assert {tuple(r) for r in untaught.select("p_poor", "p_toxic").distinct().collect()} == {(0.5, 0.5)}
