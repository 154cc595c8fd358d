"""Small document tables with odd rows, made up for the tests."""

import random

SCHEMA = "doc_id bigint, text string, source string, part int, keys string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeéñ,") for _ in range(pick.randint(1, 7))) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Copies, near copies, shared passages, repeats inside a text, and nulls; two columns clash with working names."""
    base, passage = prose(1, 300), prose(2, 40)
    edited = base.split()
    edited[150] = "changed"
    texts = [None, "", " \n\t ", "one", prose(3, 12), prose(4, 13), base, base, " ".join(edited), f"{prose(5, 90)} {passage} {prose(6, 80)}",
             f"{passage}\n{prose(7, 60)}\n\n{passage}", "la " * 200, "la " * 150 + "end", "x" * 3000, "x" * 90 + " y",
             f"{prose(8, 30)}\u00a0{passage}\u2003\x1c\x85 # $ <b> | done\n{prose(8, 30)}\n", prose(9, 2500) + " " + base]
    rows = [(i * 3 - 6, t, f"host{i % 3}" if i % 5 else None, i, "k") for i, t in enumerate(texts)]
    return rows + [rows[9], rows[9], (None, passage + " " + prose(10, 20), None, None, None)]


def documents(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
