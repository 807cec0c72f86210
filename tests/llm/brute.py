"""Plain Python versions of the text operators, and the odd documents they are compared on."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made-up documents: nulls, blanks, ties, repeats and characters of several widths.
ODD = [
    (1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "one", "b"), (5, "one", "b"), (5, "one", "b"),
    (None, "no id, Größe 中文 words\nno id, Größe 中文 words\n", "c"), (7, "a b c a b c a b c d", "a"),
    (8, "x " * 3000, "a"), (9, "\U0001F600 ünï\x0bcode\x1cstays joined\r\n\nend.", "c"), (10, "%%% $$$ | | |\n!!", None),
]


def sample(spark, data_dir, name="documents", folder="sf0.001"):
    return spark.read.parquet(str(data_dir / folder / f"{name}.parquet"))


def odd_docs(spark):
    """The odd documents with extra columns whose names operators also use for their results."""
    return spark.createDataFrame(
        [(*r, "kept", i) for i, r in enumerate(ODD)], "doc_id long, text string, source string, row string, size long")


def quality_counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, inside = Counter(runs), set()
    for i, r in enumerate(runs):
        if seen[r] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def leaks(text, items, window=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def lower(t):
        return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")

    words, hit, found = word.findall(lower(text)), set(), set()
    for item_id, item in items:
        own = word.findall(lower(item))
        for i in range(max(1, len(own) - window + 1) if own else 0):
            run = own[i:i + window]
            for at in range(len(words) - len(run) + 1):
                if words[at] == run[0] and words[at:at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)
