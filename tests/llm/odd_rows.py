"""Made-up rows for the tests of corpus operators, odd cases included."""
import random

from pyspark.sql import functions as F

#: Columns that operators use themselves; the tables of the tests hold them with other values.
CLASHING = ("id", "key", "n", "size", "start", "starts", "block", "hashes", "leader", "rank", "n_words", "payload", "same")


def with_clashes(df):
    return df.withColumns({c: F.lit("other") for c in CLASHING if c not in df.columns})


def invented_texts() -> list[str | None]:
    """Made-up texts: copies, copies with edits, shared passages, repeated lines, and odd cases."""
    draw = random.Random(7)
    words = ["".join(draw.choice(["ti", "an", "the", "or", "Es", "ño", "x"]) for _ in range(draw.randrange(1, 5))) for _ in range(4000)]
    text = lambda n: [draw.choice(words) for _ in range(n)]
    passage, base, long = text(30), text(120), text(9000)
    out: list[str | None] = [None, "", " \t\n\x0b", "one", "one", "a b c d", "A b c d", "a b c d e", "a b c d e f", "!!! ###", " ", "梦 梦 <s> <|endoftext|>",
                             "\x00 \x1f", "x" * 30_000, " ".join(long), " ".join(long[:-3]), "same line\n" * 40, "a a a a a a a a a a a a a a a a a a a"]
    for k in range(40):
        edited = list(base)
        for _ in range(k % 6):
            edited[draw.randrange(120)] = draw.choice(words)
        out.append(" ".join(edited))
        own = text(draw.randrange(5, 90))
        out.append(" ".join([*own, *passage[:draw.choice([12, 13, 30])], *text(10)]) + "\n")
        out.append("  ".join(own) if k % 3 else ". ".join(own) + ".")
    return out + out[20:30]
