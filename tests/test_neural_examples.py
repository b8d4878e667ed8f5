"""Examples without stored text vectors: made up texts train and score as with the vectors beside them."""

import numpy as np

from cardpricer.operators import text


def made_up(spark):
    rows = [(k, " ".join(f"word{j}" for j in range(k % 9)) + " {T}: Flying", float(k % 5)) for k in range(60)]
    tokens = spark.createDataFrame(rows, "id long, oracle_text string, target double")
    return tokens, text.build_vocabulary(text.tokenize_rows(tokens)).where("token != 'word3'")


def test_sent_and_joined_vocabularies_encode_alike(spark):
    rows, vocabulary = made_up(spark)
    tokens = text.tokenize_rows(rows)
    for length in (6, 128):
        sent, joined = ({r.id: tuple(r) for r in text.encode(tokens, vocabulary, length, n).collect()} for n in (1000, 3))
        assert sent == joined and len(sent) == 60
    plan = text.encode(tokens, vocabulary)._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Generate" not in plan
