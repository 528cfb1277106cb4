"""Secrets in texts: candidate strings, and a random forest that drops the harmless ones."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.llm.storage import save

# Anything that could be a key: an unbroken run of key characters.
CANDIDATE = re.compile(r"[A-Za-z0-9_\-+/=.~]{12,}")

# Words that stand just before a secret in code and configuration.
HINTS = ("key", "apikey", "token", "secret", "password", "passphrase", "passwd", "pwd", "auth", "bearer", "credential", "api", "private")


def _any(words: Iterable[str]) -> str:
    return "(?:" + "|".join(words) + ")"


# A hint counts as a word or as a part of a name, as in api_key, apiKey and API_KEY, but not within "author".
_HINT = _any((
    rf"(?<![a-z]){_any(HINTS)}s?(?![a-z])",
    rf"{_any(h.capitalize() for h in HINTS)}s?(?![a-z])",
    rf"(?<![A-Z]){_any(h.upper() for h in HINTS)}S?(?![A-Z])",
))
NAMED = re.compile(_HINT)

# What is assigned to such a word or quoted behind it, with any characters: passwords
# are often short or broken by signs.
HINTED = re.compile(
    rf"""{_HINT}[\w\-]{{0,25}}+["'`\])]{{0,3}}\s*+"""
    # A hint that is followed by another with its own value announces nothing itself.
    r"""(?:(?:[:=]+>?|,|\(|is\b)?+\s*+(?P<mark>["'`])(?P<quoted>(?:\\.|(?!(?P=mark))[^\\\n])+)(?P=mark)|"""
    rf"""[:=]+>?[^\S\n]*+(?!{_HINT}[\w\-]{{0,25}}+["']?\s*+[:=])(?P<plain>[^\s"'`]\S+))"""
)
LEAST_HINTED = 6

# Frequent words of English, French, German and Spanish: what letters follow one another, and what is a word.
COMMON = """
the and that have for not with you this but his from they say her she will one all would there their what out about who get
which when make can like time just him know take people into year your good some could them see other than then now look only
come over think also back after use two how our work first well way even new want because any these give day most user name
file data value test index page list type state number string error message default result system public main server
les des est que une dans qui par pour plus avec sur pas tout fait sont nous vous mais comme cette bien sans entre
der die und den von das mit sich ist dem nicht ein eine als auch auf nach wie noch werden aus hat dass sie einem
los las del con para por una como pero sus hasta hay donde quien desde todo nos durante todos uno
""".split()

FEATURES = ("length", "digits", "capitals", "signs", "changes", "surprise", "known", "hinted", "assigned", "quoted", "in_path", "word_after")
_WORD = re.compile(r"[A-Za-z]{2,}")

# Made-up findings of each class that the filter is trained on if no labelled ones are given.
EXAMPLES = 4000


class Surroundings:
    """Measures a candidate and its neighbourhood against the usual letter pairs and words of a language."""

    def __init__(self, words: Iterable[str] = COMMON):
        self.words = frozenset(words)
        self.longest = max(map(len, self.words))
        counts = np.full((256, 256), 0.02)
        for word in self.words:
            letters = np.frombuffer(f" {word} ".encode(), np.uint8)
            np.add.at(counts, (letters[:-1], letters[1:]), 1)
        self.surprise = -np.log2(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    def _known(self, word: str) -> int:
        """Letters of ``word`` covered by dictionary words, taken greedily from the left."""
        at = covered = 0
        while at < len(word):
            size = next((k for k in range(min(self.longest, len(word) - at), 1, -1) if word[at : at + k] in self.words), 0)
            covered += size
            at += size or 1
        return covered

    def measure(self, text: str, start: int, end: int) -> list[float]:
        """The :data:`FEATURES` of ``text[start:end]``."""
        found = text[start:end]
        low = np.frombuffer(found.lower().encode(), np.uint8)
        kinds = [c.isdigit() + 2 * c.isupper() + 4 * c.islower() for c in found]
        before, after = text[max(0, start - 40) : start], text[end : end + 20]
        line = text[max(start - 60, 0) : start].rpartition("\n")[2]
        return [
            float(len(found)),
            sum(k == 1 for k in kinds) / len(found),
            sum(k == 2 for k in kinds) / len(found),
            sum(k == 0 for k in kinds) / len(found),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / len(found),
            float(self.surprise[low[:-1], low[1:]].mean()),
            sum(self._known(w) for w in _WORD.findall(found.lower())) / len(found),
            float(bool(NAMED.search(text[max(0, start - 30) : start]))),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))),
            float(before[-1:] in ("'", '"')),
            float("/" in found or "://" in line),
            float(bool(re.match(r"\W*[a-z]{2,}", after))),
        ]


def findings(docs: DataFrame, surroundings: Surroundings) -> DataFrame:
    """``(key, start, found, measures...)``: every candidate in the whole texts of ``docs(key, text)``.

    ``start`` counts characters from 0. An assignment such as ``name=value`` is
    searched from its value on. What a hint announces is a candidate as a whole,
    also if it is short or has other characters. Null and empty texts have no candidates.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for key, text in zip(b["key"], b["text"]):
                places = set()
                for m in HINTED.finditer(text or ""):
                    start, end = m.span("quoted" if m["quoted"] else "plain")
                    if m["plain"]:
                        end = start + len(m["plain"].rstrip(".,;)]}\"'`"))
                    if end - start >= LEAST_HINTED:
                        places.add((start, end))
                for m in CANDIDATE.finditer(text or ""):
                    start = m.start() + (m[0].rstrip("=").rfind("=") + 1)
                    end = start + len(text[start : m.end()].rstrip("."))
                    if end - start >= 12:
                        places.add((start, end))
                rows += [(key, start, text[start:end], *surroundings.measure(text, start, end)) for start, end in sorted(places)]
            if rows:
                yield pd.DataFrame(rows, columns=["key", "start", "found", *FEATURES])

    return docs.select("key", "text").mapInPandas(scanned, "key long, start long, found string, " + ", ".join(f"{f} double" for f in FEATURES))


def made_findings(surroundings: Surroundings, rows: int = EXAMPLES, seed: int = 5) -> list[tuple]:
    """``(label, measures...)`` of made-up secrets and harmless strings in made-up lines, always the same ones."""
    rng = random.Random(seed)
    hexadecimal, letters = "0123456789abcdef", string.ascii_letters + string.digits
    drawn = lambda alphabet, least, most: "".join(rng.choice(alphabet) for _ in range(rng.randint(least, most)))
    # Words that are not common ones are put together from pieces of these.
    piece = lambda common: common[(at := rng.randrange(len(common) - 1)) : at + rng.randint(2, 3)]
    word = lambda: "".join(rng.choice([str, piece, piece])(rng.choice(COMMON)) for _ in range(rng.randint(1, 6)))
    words = lambda by, n: by.join(word() for _ in range(n))

    def issued() -> str:
        # Published forms of issued keys.
        upper = string.ascii_uppercase + string.digits
        return rng.choice([
            lambda: "AKIA" + drawn(upper, 16, 16), lambda: f"gh{rng.choice('pousr')}_" + drawn(letters, 36, 36), lambda: "AIza" + drawn(letters + "_-", 35, 35),
            lambda: "xoxb-" + drawn(string.digits, 11, 12) + "-" + drawn(letters, 24, 24), lambda: "sk_live_" + drawn(letters, 24, 32),
        ])()

    def password() -> str:
        return rng.choice([
            lambda: drawn(hexadecimal, 12, 64), lambda: drawn(letters, 8, 40), lambda: drawn(letters + "+/", 20, 60) + rng.choice(["", "=", "=="]),
            lambda: drawn(letters + "!@#$%^&*?", 7, 20), lambda: rng.choice(COMMON).capitalize() + drawn("!@#$%&*?", 1, 1) + drawn(letters + "!@#$%", 3, 8),
            lambda: rng.choice(COMMON).capitalize() + drawn(string.digits, 2, 4) + drawn("!@#$%&*?", 1, 1),
            lambda: "".join(rng.choice([c, c.upper(), rng.choice(string.digits + "&$!")]) for c in rng.choice(COMMON) + rng.choice(COMMON)) + drawn(string.digits, 1, 2),
        ])()

    def harmless() -> str:
        return rng.choice([
            word, word, lambda: word().capitalize(), lambda: word().capitalize(), lambda: word().upper(), lambda: words("-", 3),
            lambda: word().capitalize() + "-" + word().capitalize() + drawn(string.digits, 0, 4), lambda: word() + drawn(string.digits, 1, 4), lambda: words("_", 3), lambda: words(".", 3),
            lambda: words("_", 3).upper(), lambda: words("/", 4), lambda: word() + word().capitalize() + word().capitalize() + "()", lambda: drawn(string.digits, 6, 19),
            lambda: words("_", 2) + "(" + word() + ")", lambda: word() + ".com/" + words("/", 2), lambda: word().upper() + "." + word().upper(), lambda: drawn(string.digits + ".-/", 8, 16),
        ])()

    def line(found: str, announced: bool) -> tuple[str, int]:
        sign = rng.choice(["=", " = ", ": ", "': '", '="', ' = "', '": "'])
        name = rng.choice([rng.choice(HINTS), word() + "_" + rng.choice(HINTS), rng.choice(HINTS).upper(), word() + rng.choice(HINTS).capitalize()])
        before = words(" ", rng.randint(0, 6)) + rng.choice([" ", "\n", ". "]) + (name + sign if announced else rng.choice(["", "", '"', "(", word() + "="]))
        close = sign[-1] if announced and sign[-1] in "'\"" else ""
        return before + found + close + rng.choice([" ", "\n", ", ", ""]) + words(" ", rng.randint(0, 4)), len(before)

    out = []
    for i in range(rows):
        # Hexadecimal strings that nothing announces are mostly checksums.
        bare = lambda: drawn(hexadecimal, 16, 64)
        for label, found, announced in ((1.0, issued(), i % 2 == 0) if i % 3 == 0 else (1.0, password(), True), (0.0, bare(), False) if i % 10 == 0 else (0.0, harmless(), i % 3 == 0)):
            text, start = line(found, announced)
            out.append((label, *surroundings.measure(text, start, start + len(found))))
    return out


def train_filter(labelled: DataFrame) -> PipelineModel | None:
    """Random forest on labelled findings; None if a class is missing.

    ``labelled`` has a ``label`` of 0 or 1 and the :data:`FEATURES`. It is read in one
    fixed order, so the same findings always give the same forest.
    """
    sample = save(labelled.select("label", *FEATURES).coalesce(1).sortWithinPartitions("label", *FEATURES), "secret-sample")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", numTrees=40, maxDepth=8, minInstancesPerNode=2, seed=5)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(sample)


def secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``(key, start, found, score)``: the candidates of ``docs(key, text)`` that the forest confirms.

    The forest is trained on ``labelled`` findings (:func:`findings` and a ``label``), or
    on :func:`made_findings` if there are none. Neither depends on ``docs``, so a text has
    the same findings in any corpus. Labelled findings of one class confirm nothing.
    """
    surroundings = Surroundings()
    if labelled is None:
        columns = ", ".join(f"{name} double" for name in ("label", *FEATURES))
        labelled = docs.sparkSession.createDataFrame(made_findings(surroundings), columns)
    found, model = findings(docs, surroundings), train_filter(labelled)
    if model is None:
        return found.select("key", "start", "found", F.lit(0.0).alias("score")).where("false")
    scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select("key", "start", "found", "score")


def mask_secrets(docs: DataFrame, mark: str = "<SECRET>") -> DataFrame:
    """``docs`` with every confirmed secret in ``text`` replaced by ``mark``; no row is dropped."""
    key = F.xxhash64("text", F.octet_length("text"))
    found = secrets(docs.select(key.alias("key"), "text")).groupBy("key").agg(F.collect_set("found").alias("found"))
    # Longer secrets first, since one may contain another.
    ordered = F.array_sort("found", lambda a, b: F.length(b) - F.length(a))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("key"))
    joined = keyed.join(found.select("key", ordered.alias("found")), "key", "left")
    clean = F.aggregate("found", F.col("doc.text"), lambda text, s: F.replace(text, s, F.lit(mark)))
    text = F.when(F.col("found").isNull(), F.col("doc.text")).otherwise(clean)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
