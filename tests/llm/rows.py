"""Small tables for the tests; all texts are made up for them."""

import random


SYLLABLES = {"en": "the in of and ing tion er".split(), "es": "ción ñor las que dad mente el".split()}


def prose(rng: random.Random, lang: str = "en", words: int = 60) -> str:
    word = lambda: "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
    return " ".join(word() for _ in range(words))


def documents(spark, n: int = 60, seed: int = 1):
    """Texts in two languages with exact and near copies, null and empty ones, and clashing columns."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = "es" if i % 3 == 0 else "en"
        rows.append([i, prose(rng, lang, rng.choice([3, 40, 150])), lang, f"s{i % 4}" if i % 5 else None])
    for i in range(10):
        rows.append([n + i, rows[i][1].replace(" ", "  ", 2), None, "s1"])
        changed = rows[i + 10][1].split(" ")
        changed[len(changed) // 2] = "different"
        rows.append([2 * n + i, " ".join(changed), "en", "s0"])
    rows += [[500, None, None, "s1"], [501, "", "en", None], [502, " \n\t", None, "s2"], [503, "12 34 !!", "en", "s2"]]
    rows = [(*r, 1, "x", 0.5) for r in rows]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, id int, size string, before double")


def texts(docs) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, as the operators define them."""
    return (text or "").encode().lower().split()


def linked_groups(nodes, linked) -> dict:
    """Smallest node that each one reaches, by comparing all pairs."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


