"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are first mapped to kinds: insult, threat, target, negation, report or other.  Small
transducers read the kinds of a clause: one marks insults and threats, the others mark
whether the clause addresses somebody, whether a negation stands shortly before, and
whether the words before report what somebody said.  They are composed into one
transducer, which turns each match into a pattern such as "insult, targeted, reported".
The weights of the patterns in a text add up to the log-odds of its score.

Insults are learned from labelled texts: words that follow many different words in toxic
texts and hardly occur in others.  Counting what stands before a word keeps copies of
one toxic text from turning all of its words into insults.  Pattern weights start from
``PRIOR`` and move as far as the labels demand.
Both are fitted on a bounded sample of the labelled rows; every text is scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simgraph.llm.words import slices

SAMPLE = 20_000
"""Labelled texts at most that the grammar is fitted on."""
CANDIDATES = 50_000
"""Words at most that are considered as insults, those of the most toxic texts first."""
LEAST_CONTEXTS = 6
"""Different words that an insult must follow in toxic texts, and ten times as many as texts without the label hold it."""

WORD = re.compile(r"[^\W\d_]+(?:(?<=n)['’]t\b)?")
"""Letters in a row; "isn't" and its like are one word."""
CLAUSE = re.compile(r"[.,;:!?\n]+")

THREATS = "kill murder stab shoot strangle hurt destroy töten umbringen erschießen tuer étrangler matar apuñalar".split()
TARGETS = "you your yours he him she her they them du dich dir ihr euch sie er tu toi te vous il elle ils tú ti usted ustedes él ella ellos".split()
NEGATIONS = "not no never nicht kein keine nie pas jamais ni nunca".split()
REPORTS = "said says wrote called told claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

KINDS = ("insult", "threat", "target", "negation", "report", "other")
SCOPE = 3
"""Words after a negation that it still denies."""


@dataclass(frozen=True)
class Transducer:
    """Reads kinds of words and writes a mark for each.

    ``arcs`` leads from a state and a kind to the next state and the mark.  A clause is read
    from every start; only ways that stop in one of ``ends`` count.
    """

    starts: frozenset
    arcs: dict[tuple, tuple]
    ends: frozenset


def compose(*parts: Transducer) -> Transducer:
    """One transducer that runs all parts together; its states and marks are tuples of theirs."""
    starts = frozenset(product(*(p.starts for p in parts)))
    arcs, open_states, met = {}, list(starts), set(starts)
    while open_states:
        state = open_states.pop()
        for kind in KINDS:
            steps = [p.arcs.get((s, kind)) for p, s in zip(parts, state, strict=True)]
            if None in steps:
                continue
            after, marks = zip(*steps, strict=True)
            arcs[state, kind] = (after, marks)
            if after not in met:
                met.add(after)
                open_states.append(after)
    return Transducer(starts, arcs, frozenset(s for s in met if all(x in p.ends for p, x in zip(parts, s, strict=True))))


MATCH = Transducer(frozenset({0}), {(0, k): (0, k if k in ("insult", "threat") else None) for k in KINDS}, frozenset({0}))
# A target may stand behind the match, so one way expects a target and the other expects none.
TARGETED = Transducer(
    frozenset({"none", "awaited"}),
    {("none", k): ("none", 0) for k in KINDS if k != "target"}
    | {("awaited", k): ("found" if k == "target" else "awaited", 1) for k in KINDS}
    | {("found", k): ("found", 1) for k in KINDS},
    frozenset({"none", "found"}),
)
# The state is how many words a negation still reaches; a second negation within reach lifts the first.
NEGATED = Transducer(
    frozenset({0}),
    {(n, k): ((0 if n else SCOPE) if k == "negation" else max(n - 1, 0), int(n > 0)) for n in range(SCOPE + 1) for k in KINDS},
    frozenset(range(SCOPE + 1)),
)
REPORTED = Transducer(frozenset({0}), {(s, k): (int(s or k == "report"), s) for s in (0, 1) for k in KINDS}, frozenset({0, 1}))
CLAUSES = compose(MATCH, TARGETED, NEGATED, REPORTED)

PRIOR = {"bias": -2.0, "insult": 2.0, "threat": 2.5, "targeted": 0.5, "negated": -0.5, "reported": -0.5}
"""Log-odds of a text without matches, of each match, and what its other marks add."""


def patterns() -> list[tuple[str, int, int, int]]:
    """All matches that the grammar can emit: kind, targeted, negated, reported."""
    return [(kind, t, n, r) for kind in ("insult", "threat") for t in (0, 1) for n in (0, 1) for r in (0, 1)]


def readings(kinds: list[str], grammar: Transducer = CLAUSES) -> list[list[tuple]]:
    """The marks of every way through ``grammar`` that reads the whole clause."""
    ways = [(start, []) for start in grammar.starts]
    for kind in kinds:
        # Every way has one next step at most, so there are never more ways than starts.
        steps = [(grammar.arcs.get((state, kind)), marks) for state, marks in ways]
        ways = []
        for step, marks in steps:
            if step:
                marks.append(step[1])
                ways.append((step[0], marks))
    return [marks for state, marks in ways if state in grammar.ends]


@dataclass(frozen=True)
class Grammar:
    """The learned insults with their strengths (0 to 1), and the weights of all patterns, bias first."""

    insults: dict[str, float]
    weights: tuple[float, ...]

    def kind(self, word: str) -> str:
        if word in self.insults:
            return "insult"
        return "negation" if word.endswith(("'t", "’t")) else _KINDS.get(word, "other")

    def matches(self, text: str) -> Counter:
        """How strongly each pattern occurs in a text: the sum of its words' strengths."""
        found: Counter = Counter()
        for clause in CLAUSE.split(text.lower()):
            words = WORD.findall(clause)
            kinds = [self.kind(w) for w in words]
            if "insult" not in kinds and "threat" not in kinds:
                continue
            for marks in readings(kinds):
                for word, mark in zip(words, marks, strict=True):
                    # A threat without somebody it is aimed at is no threat.
                    if mark[0] == "insult" or mark[0] == "threat" and mark[1]:
                        found[mark] += self.insults.get(word, 1)
        return found

    def features(self, text: str) -> list[float]:
        found = self.matches(text)
        return [1.0, *(np.log2(1 + found[p]) for p in patterns())]

    def triggers(self) -> str:
        """A pattern that every text with a match contains."""
        return "(?:^|[^\\pL])(?:" + "|".join(sorted({*self.insults, *THREATS})) + ")(?:$|[^\\pL])"


_KINDS = {w: kind for kind, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}


def prior_weights() -> np.ndarray:
    return np.array([PRIOR["bias"], *(PRIOR[k] + t * PRIOR["targeted"] + n * PRIOR["negated"] + r * PRIOR["reported"] for k, t, n, r in patterns())])


def fit_weights(x: np.ndarray, y: np.ndarray, trust: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton steps, held to the prior with strength ``trust``."""
    prior = prior_weights()
    w = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + trust * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + trust * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
    return w


def fit(labelled: DataFrame) -> Grammar:
    """Learn a grammar from ``text`` and ``toxic`` (0 or 1) of at most ``SAMPLE`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                seen[toxic].update(set(WORD.findall(text.lower())))
        terms = list(seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([seen[1][t] for t in terms], pa.int64()), pa.array([0] * len(terms), pa.int64())], ["term", "toxic", "clean"])
        terms = list(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([0] * len(terms), pa.int64()), pa.array([seen[0][t] for t in terms], pa.int64())], ["term", "toxic", "clean"])

    counted = labelled.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    enough = f"toxic >= {LEAST_CONTEXTS} and toxic >= 10 * clean"
    likely = {r.term: r.clean for r in counted.where(enough).orderBy(F.desc("toxic"), "term").limit(CANDIDATES).collect()}

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = (["", *WORD.findall(t.lower())] for t in batch["text"].to_pylist())
            pairs = sorted({(w, before) for text in words for before, w in zip(text, text[1:], strict=False) if w in likely})
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["term", "before"])

    varied = labelled.where("toxic = 1").mapInArrow(contexts, "term string, before string").groupBy("term").agg(F.count_distinct("before").alias("n"))
    insults = {r.term: r.n / (r.n + 10 * likely[r.term]) for r in varied.where(f"n >= {LEAST_CONTEXTS}").collect() if r.n >= 10 * likely[r.term]}
    grammar = Grammar(insults, tuple(prior_weights()))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = Counter((*grammar.features(t), float(y)) for t, y in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True))
            yield pa.RecordBatch.from_arrays([pa.array([list(r) for r in rows], pa.list_(pa.float64())), pa.array(list(rows.values()), pa.int64())], ["row", "n"])

    rows = labelled.mapInArrow(features, "row array<double>, n long").collect()
    if not rows:
        return grammar
    table = np.repeat(np.array([r.row for r in rows]), [r.n for r in rows], axis=0)
    return Grammar(insults, tuple(fit_weights(table[:, :-1], table[:, -1])))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most`` labelled documents, the same ones in every run.

    ``docs`` and ``labels`` have ``id``.  Rows without a text or with another label than 0
    or 1 do not count.
    """
    chosen = labels.where("toxic in (0, 1)").orderBy(F.xxhash64("id"), "id", "toxic").limit(most).select("id", F.col("toxic").cast("int").alias("toxic"))
    return docs.where("text is not null").join(F.broadcast(chosen), "id").select("text", "toxic")


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row; null and empty texts score as a text without matches."""
    shipped = docs.sparkSession.sparkContext.broadcast(grammar)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = shipped.value
        weights, triggers = np.array(grammar.weights), grammar.triggers()
        for part in slices(batches):
            texts = pc.fill_null(part["text"], "")
            scores = np.full(part.num_rows, weights[0])
            for i in np.flatnonzero(pc.match_substring_regex(texts, triggers, ignore_case=True).to_numpy(zero_copy_only=False)):
                scores[i] = weights @ grammar.features(texts[i].as_py())
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(1 / (1 + np.exp(-np.clip(scores, -30, 30))))], ["id", "score"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, score double")
