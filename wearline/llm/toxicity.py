"""Toxicity from a weighted grammar of clauses.

Small transducers read the words of a clause: insults, threats, targets,
negation and reported speech. Composed, they form one machine whose weight for a
clause depends on how these meet: an insult counts more next to its target and
much less when it is negated or quoted. The insults are word starts learned from
labelled documents, together with their weights.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import MAX_ROWS, held_out, training_rows
from .tables import stage

ACCEPT = 0.3
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[.!?;\n]+")
STEM_LENGTHS = range(3, 9)

THREATS = "kill hurt destroy burn beat strangle stab shoot hang töten umbringen tuer frapper matar golpear"
TARGETS = "you your yours yourself he him she her they them their du dich dir sie ihr tu toi te vous tú ti usted ustedes"
NEGATIONS = "not never no cannot nicht kein keine nie pas jamais nunca ni"
REPORTS = "said says called calls quoted wrote told claimed reported sagte schrieb dit écrit dijo escribió"
CLASSES = {w: c for c, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words.split()}
SYMBOLS = ("other", "insult", *dict.fromkeys(CLASSES.values()))

# A transducer maps (state, symbol) to (next state, added weight, factor); what
# it does not list keeps the state. The factor scales the weight that all
# transducers add at this word. State 0 is the start.
Transducer = dict[tuple[int, str], tuple[int, float, float]]
INSULT: Transducer = {(0, "insult"): (1, 0.6, 1.0), (1, "insult"): (1, 1.2, 1.0), (1, "target"): (1, 0.6, 1.0)}
THREAT: Transducer = {(0, "threat"): (1, 0.0, 1.0), (1, "target"): (0, 1.5, 1.0), (1, "other"): (2, 0.0, 1.0),
                      (2, "target"): (0, 1.0, 1.0), (2, "other"): (0, 0.0, 1.0)}
TARGET: Transducer = {(0, "target"): (1, 0.0, 1.0), (1, "insult"): (0, 0.8, 1.0)}
NEGATION: Transducer = {(0, "negation"): (1, 0.0, 1.0), (1, "other"): (2, 0.0, 1.0), (2, "other"): (0, 0.0, 1.0),
                        (1, "target"): (1, 0.0, 1.0), (1, "insult"): (0, 0.0, 0.2), (2, "insult"): (0, 0.0, 0.2)}
REPORT: Transducer = {(0, "report"): (1, 0.0, 1.0), (1, "insult"): (1, 0.0, 0.3), (1, "target"): (1, 0.0, 0.3)}


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """The machine that runs all ``parts`` at once, over its reachable states."""
    start = (0,) * len(parts)
    table, open_states = {}, [start]
    while open_states:
        state = open_states.pop()
        for symbol in SYMBOLS:
            moves = [part.get((s, symbol), (s, 0.0, 1.0)) for part, s in zip(parts, state)]
            after = tuple(m[0] for m in moves)
            table[state, symbol] = after, sum(m[1] for m in moves) * float(np.prod([m[2] for m in moves]))
            if (after, SYMBOLS[0]) not in table and after not in open_states:
                open_states.append(after)
    return table


GRAMMAR = compose(INSULT, THREAT, TARGET, NEGATION, REPORT)
MEASURES = 4
SPARE_WORDS = 150  # added to a text's length, so that one word does not fill a short text


def role(word: str) -> str:
    """The symbol a word stands for, contractions included (you're, isn't)."""
    if word.endswith("n't"):
        return "negation"
    return CLASSES.get(word) or CLASSES.get(word.partition("'")[0], "other")


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems with weights (a stem that ends in ``$`` is a whole word),
    and the logistic weights of a document's MEASURES after the intercept."""

    stems: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = (-4.0, 1.0, 1.0, 1.0, 0.0)

    def finder(self) -> re.Pattern:
        words = sorted((s for s in self.stems if s), key=len, reverse=True)
        parts = [re.escape(s[:-1]) + r"(?![^\W\d_])" if s.endswith("$") else re.escape(s) for s in words]
        return re.compile(r"(?<![^\W\d_])(?:" + "|".join([*parts, *(t + r"\b" for t in THREATS.split())]) + ")")

    def weight(self, word: str) -> float:
        found = self.stems.get(word + "$", 0.0)
        return max([found, *(self.stems.get(word[:k], 0.0) for k in STEM_LENGTHS if k <= len(word))])


def clause_weight(clause: str, model: ToxicityModel) -> float:
    state, total = (0,) * 5, 0.0
    for word in WORD.findall(clause):
        insult = model.weight(word)
        state, added = GRAMMAR[state, "insult" if insult else role(word)]
        total += added * (insult or 1.0)
    return total


def plain(text: str | None) -> str:
    """Lower case, with typographic apostrophes as plain ones."""
    return (text or "").lower().replace("\u2019", "'")


def measure(texts: Iterator[str | None], model: ToxicityModel) -> np.ndarray:
    """Per text: its clauses' total weight (as a share of itself plus 1, and its
    logarithm), the logarithm of the heaviest clause, and total weight per word."""
    finder, out = model.finder(), []
    for text in texts:
        text = plain(text)
        if not finder.search(text):
            out.append((0.0,) * MEASURES)
            continue
        found = [clause_weight(c, model) for c in CLAUSE.split(text) if finder.search(c)]
        total = sum(found)
        words = SPARE_WORDS + text.count(" ")
        out.append((total / (1 + total), float(np.log1p(total)), float(np.log1p(max(found, default=0.0))), 10 * total / words))
    return np.array(out, float).reshape(-1, MEASURES)


def logistic(x: np.ndarray, weights: np.ndarray | tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-(weights[0] + x @ np.asarray(weights[1:]))))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Newton's method on ridge-penalised logistic loss."""
    design, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    penalty = np.diag([1e-3] + [ridge] * x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        w = w + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, design.T @ (y - p) - penalty @ w)
    return tuple(w.tolist())


def word_terms(text: str | None) -> set[str]:
    """Words of a text (with ``$``), and word starts that it has at least twice."""
    counts = Counter(WORD.findall(plain(text)))
    starts: Counter = Counter()
    for word, n in counts.items():
        for k in STEM_LENGTHS:
            if k <= len(word):
                starts[word[:k]] += n
    return {w + "$" for w in counts} | {s for s, n in starts.items() if n > 1}


def choose_stems(rows: list[tuple[int, list[str]]], max_stems: int) -> dict[str, float]:
    """Stems that toxic documents have and clean ones lack, with weights.

    ``rows`` has each document's label and candidate terms. Terms that many
    toxic documents share are taken first. More are added while they reach
    toxic documents that have fewer than two stems so far; what then remains to
    be gained by chance is left alone.
    """
    toxic, clean = ({i for i, (label, _) in enumerate(rows) if bool(label) == kind} for kind in (True, False))
    having: dict[str, set[int]] = {}
    for i, (_, terms) in enumerate(rows):
        for term in terms:
            having.setdefault(term, set()).add(i)
    good = {t: len(d & toxic) / max(len(toxic), 1) for t, d in having.items()}
    bad = {t: len(d & clean) / max(len(clean), 1) for t, d in having.items()}
    missing = dict.fromkeys(toxic, 2)
    chosen: dict[str, float] = {}

    def take(term: str) -> None:
        chosen[term] = float(np.clip(np.log((good[term] + 1e-4) / (bad[term] + 1e-4)) / 4, 0.3, 1.5))
        for i in having[term] & toxic:
            missing[i] -= 1
        root = term.rstrip("$")
        for other in [t for t in having if root.startswith(t.rstrip("$")) or t.startswith(root)]:
            del having[other]

    common = max(0.04, 4 / max(len(toxic), 1))
    for term in sorted(having, key=lambda t: (-good[t], -len(t), t)):
        if term in having and good[term] >= common and 20 * bad[term] < good[term]:
            take(term)
    least = max(2.0, 0.02 * len(toxic))
    while len(chosen) < max_stems and having:
        gain = {t: sum(missing.get(i, 0) > 0 for i in d) - 5 * bad[t] * len(toxic) for t, d in having.items()}
        best = max(gain, key=lambda t: (gain[t], len(t), t))
        if gain[best] < least:
            break
        take(best)
    return chosen


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, candidates: int = 2000, max_stems: int = 200
) -> ToxicityModel:
    """Learn stems and weights from at most ``max_rows`` labelled documents.

    Spark counts, per word and word start, the toxic and clean documents that
    have it. The ``candidates`` most telling terms, and which documents have them,
    reach the driver; rarer insults are chosen from them until there are
    ``max_stems``. Both bound the model, not the documents it scores. Without toxic
    or clean labels nothing is toxic.
    """
    rows = stage(training_rows(docs, labels, "toxic", max_rows).select("text", "label"), "toxic-labels")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not (sizes.get(1) and sizes.get(0)):
        return ToxicityModel(weights=(-4.0, 0.0, 0.0, 0.0, 0.0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[label > 0].update(word_terms(text))
            terms = [*{*found[0], *found[1]}]
            yield pa.RecordBatch.from_pydict(
                {"term": terms, "toxic": [found[1][t] for t in terms], "clean": [found[0][t] for t in terms]}
            )

    toxic, clean = F.sum("toxic") / sizes[1], F.sum("clean") / sizes[0]
    telling = (
        rows.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
        .agg(F.sum("toxic").alias("n"), (toxic - 5 * clean).alias("lead"))
        .filter("n > 1 and lead > 0").orderBy(F.desc("lead"), F.desc(F.length("term")), "term").limit(candidates)
    )
    terms = {r["term"] for r in telling.collect()}

    def have(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(terms & word_terms(t)) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.string()))], names=["label", "terms"])

    having = rows.mapInArrow(have, "label int, terms array<string>").collect()
    stems = choose_stems([(r["label"], r["terms"]) for r in having], max_stems)
    draft = ToxicityModel(stems)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(measure(batch.column(0).to_pylist(), draft).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(1), values], names=["label", "x"])

    found = rows.mapInArrow(weigh, "label int, x array<double>").toPandas()
    x = np.array(found["x"].tolist(), float).reshape(-1, MEASURES)
    return ToxicityModel(stems, fit_logistic(x, (found["label"] > 0).to_numpy(float)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1, higher is
    more toxic) and predicted. Null and empty texts score as clean ones. Repeated
    rows are scored each, and an empty table gives no rows."""
    model = fit(docs, labels, max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = logistic(measure(batch.column(1).to_pylist(), model), model.weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
