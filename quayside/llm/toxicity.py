"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into symbols: insults, threats, the person
aimed at, negations and verbs of reported speech. Four small transducers then
rewrite the stream of symbols, and their composition is a single one:

* negation marks what follows within a few words (``not an idiot``),
* reported speech marks the rest of its clause (``she said he was an idiot``),
* a person turns the insults after it, and the nearest one before it, into directed
  ones (``you idiot``, ``I will kill you``),
* scoring reads off the kind of each match.

A clause scores by what the grammar matched in it, not by single words, and the
weight of each kind of match is learned from labelled documents. So are insults
that the built-in word list lacks, in any language: word beginnings that occur in
many different contexts of toxic documents and hardly ever elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.language import fold
from quayside.llm.sampling import labelled_sample
from quayside.llm.storage import corpus_table

# Whole words of the grammar by symbol, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown "
              "dumb fool arschloch dummkopf trottel connard imbécile salaud estúpido imbécil pendejo",
    "threat": "kill hurt destroy beat burn shoot stab töten umbringen tuer frapper matar golpear",
    "target": "you your he him she her they them du dich dir ihr euch tu toi vous tú usted ustedes",
    "negation": "not cannot no never nobody without nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says called calls wrote writes claimed quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}
NEGATION_REACH = 3
CLAUSE = re.compile(r"[^.!?;:\n]+")
# A negation like "aren't" is one word; other apostrophes part words, as in "you're" or "l'idiot".
WORD = re.compile(r"[^\W\d_]+(?:(?<=n)['’]t(?![^\W\d_]))?")
KINDS = tuple(f"{how}{what}" for what in ("insult", "threat") for how in ("", "directed ", "negated ", "reported "))
# Log-odds that each kind adds before any label is seen; the intercept comes last.
# One directed insult or threat is enough to call a text toxic.
PRIOR = np.array([3.0, 5.0, 1.0, 1.5, 0.5, 5.0, 0.0, 0.5, -3.0])


@dataclass(frozen=True)
class Transducer:
    """A deterministic machine: ``step(state, symbol) -> (state, symbol)`` over a finite set of states."""

    start: object
    step: object

    def then(self, after: Transducer) -> Transducer:
        """The machine that feeds this one's output to ``after``."""
        def step(state, symbol):
            left, between = self.step(state[0], symbol)
            right, out = after.step(state[1], between)
            return (left, right), out
        return Transducer((self.start, after.start), step)

    def tabulated(self, symbols: Iterable[str]) -> dict:
        """All transitions reachable from the start, as ``{(state, symbol): (state, symbol)}``."""
        table, waiting = {}, [self.start]
        while waiting:
            state = waiting.pop()
            if (state, "other") in table:
                continue
            for symbol in symbols:
                table[state, symbol] = self.step(state, symbol)
                waiting.append(table[state, symbol][0])
        return table


def _negate(reach: int, symbol: str) -> tuple[int, str]:
    if symbol == "negation":
        return NEGATION_REACH, "other"
    marked = f"negated {symbol}" if reach and symbol in ("insult", "threat") else symbol
    return max(0, reach - 1), marked


def _report(reported: bool, symbol: str) -> tuple[bool, str]:
    if symbol == "report":
        return True, "other"
    return reported, f"reported {symbol}" if reported and symbol in ("insult", "threat") else symbol


def _direct(state: tuple[bool, str | None], symbol: str) -> tuple[tuple[bool, str | None], str]:
    """Holds an insult or threat back until a person, the next one or the clause's end follows."""
    aimed, held = state
    if symbol == "target":
        return (True, None), f"directed {held}" if held else "other"
    if symbol == "end":
        return (False, None), held or "other"
    if symbol not in ("insult", "threat"):
        return state, symbol
    return (state, f"directed {symbol}") if aimed else ((False, symbol), held or "other")


GRAMMAR = Transducer(0, _negate).then(Transducer(False, _report)).then(Transducer((False, None), _direct))
START, TRANSITIONS = GRAMMAR.start, GRAMMAR.tabulated([*WORDS, "other", "end"])


@dataclass
class ToxicityGrammar:
    """The lexicon's learned word beginnings, and the weight of each kind of match."""

    stems: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    @cached_property
    def symbols(self) -> dict[str, str]:
        return {word: symbol for symbol, words in WORDS.items() for word in words.split()}

    @cached_property
    def triggers(self) -> ahocorasick.Automaton:
        """Finds every place where a word may start that can make a clause toxic."""
        found = ahocorasick.Automaton()
        for text in {*self.stems, *(w for w, s in self.symbols.items() if s in ("insult", "threat"))}:
            found.add_word(text, len(text))
        found.make_automaton()
        return found

    def __getstate__(self) -> dict:
        return {"stems": self.stems, "weights": self.weights}

    def symbol(self, word: str) -> str:
        if word.endswith(("'t", "’t")):
            return "negation"
        known = self.symbols.get(word)
        if known is None and self.stems and any(word.startswith(s) for s in self.stems):
            return "insult"
        return known or "other"

    def matches(self, text: str | None) -> np.ndarray:
        """How many matches of each kind the clauses of a text hold."""
        counts, text, done = np.zeros(len(KINDS)), (text or "").lower(), 0
        for end, length in self.triggers.iter(text):
            start = end - length + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            # Only clauses with a trigger are read by the grammar.
            begin = max(text.rfind(mark, done, start) for mark in ".!?;:\n") + 1
            clause = CLAUSE.match(text, max(begin, done))
            done, state = clause.end(), START
            for symbol in [*map(self.symbol, WORD.findall(clause[0])), "end"]:
                state, out = TRANSITIONS[state, symbol]
                if out in KINDS:
                    counts[KINDS.index(out)] += 1
        return counts

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability that documents with these matches (one row each) are toxic."""
        return 1 / (1 + np.exp(-(np.log1p(counts) @ self.weights[:-1] + self.weights[-1])))


def learned_stems(toxic: list[str], clean: list[str], min_share: float = 0.01, min_length: int = 4) -> list[str]:
    """Word beginnings typical of toxic texts.

    Counts the different neighbours a beginning has, so that copies of one text
    count once. Takes the shortest beginnings with enough of them in toxic texts
    and at most a fiftieth as many in clean ones.
    """
    def contexts(texts: list[str], wanted: set[str] | None) -> dict[str, set]:
        seen = defaultdict(set)
        for text in texts:
            words = WORD.findall(text.lower())
            for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
                for n in range(min_length, min(len(word), 8) + 1):
                    if wanted is None or word[:n] in wanted:
                        seen[word[:n]].add(hash((before, after)))
        return seen

    in_toxic = {s: len(c) for s, c in contexts(toxic, None).items()}
    least = max(5, min_share * len(toxic))
    frequent = {s: n for s, n in in_toxic.items() if n >= least}
    in_clean = contexts(clean, set(frequent))
    scale = len(toxic) / max(1, len(clean))
    typical = {s: n for s, n in frequent.items() if 50 * scale * len(in_clean.get(s, ())) <= n}
    longer = Counter()
    for s, n in typical.items():
        longer[s[:-1]] = max(longer[s[:-1]], n)
    # A beginning that nearly always goes on the same way is taken with its next letter.
    exact = {s for s, n in typical.items() if longer[s] < 0.95 * n}
    return sorted(s for s in exact if not any(s[:n] in exact for n in range(min_length, len(s))))


def fit_weights(counts: np.ndarray, toxic: np.ndarray, pull: float = 0.02) -> np.ndarray:
    """Logistic regression that stays near the prior weights where labels say little."""
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    weights = PRIOR.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (p - toxic) / len(x) + pull / 10 * (weights - PRIOR)
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + pull / 10 * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def fit_toxicity_grammar(labelled: DataFrame, documents_per_label: int = 1500, max_chars: int = 50_000,
                         seed: int = 5) -> ToxicityGrammar:
    """Learn from ``labelled(doc_id, text, toxic)``, ``toxic`` being 0 or 1.

    Reads about ``documents_per_label`` documents of each label, none longer than
    ``max_chars``. Without labels the built-in word list and weights stand.
    """
    usable = labelled.where(F.col("toxic").isin(0, 1) & (F.length("text") <= max_chars))
    sample = labelled_sample(usable.select("doc_id", "text", "toxic"), "toxic", "doc_id", documents_per_label, seed)
    rows = sorted({(r["text"], r["toxic"]) for r in sample.select("text", "toxic").collect()})
    if not rows:
        return ToxicityGrammar()
    grammar = ToxicityGrammar(learned_stems([t for t, y in rows if y], [t for t, y in rows if not y]))
    counts = np.array([grammar.matches(t) for t, _ in rows])
    grammar.weights = fit_weights(counts, np.array([y for _, y in rows], float))
    return grammar


def score_toxicity(texts: DataFrame, grammar: ToxicityGrammar, into: str = "score") -> DataFrame:
    """``texts`` plus the probability ``into`` that their whole ``text`` is toxic; null counts as empty."""
    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(grammar.score(np.array([grammar.matches(t) for t in column]).reshape(-1, len(KINDS))))

    return texts.withColumn(into, score("text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labelled ones."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    labels = corpus_table(spark, root, "labels").select("doc_id", "toxic")
    grammar = fit_toxicity_grammar(docs.join(labels.where(fold(5) != 0), "doc_id"))
    return score_toxicity(docs, grammar).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
