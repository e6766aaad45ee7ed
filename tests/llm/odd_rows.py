"""Documents with everything that operators must bear: nulls, blank and very long texts, repeated
rows, and extra columns whose names the operators use themselves."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, component string, " \
         "id long, hash string, hashes string, bucket string, name string, findings string, shard string, host string, p string"

LONG = " ".join(f"word{i % 997} of{i % 31}" for i in range(60_000))


def odd_documents(spark, extra=()):
    rows = [(1, None), (2, ""), (3, " \t\n \x0b"), (4, LONG), (5, "one"), (5, "one"), (6, "ünï çødé 😀 text\nwith lines\nwith lines"),
            (None, "no id at all, but a text"), (None, None), (7, "A b c\xa0d  e"), *extra]
    return spark.createDataFrame([(i, t, None, "s", None, *["x"] * 2, 9, *["x"] * 8) for i, t in rows], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
