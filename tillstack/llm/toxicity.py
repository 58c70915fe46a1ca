"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon of insults is learned from labelled documents: words, and word beginnings, that
occur in toxic documents far more often than chance allows.  Only clauses that hold an insult
or a threat are read further.  Small transducers mark who is meant, whether the clause is
negated and whether it reports what somebody said; their composition gives the clause a
pattern such as ``negated insult``, and every pattern has a learned weight.  A document's score
combines its matched clauses, not its single words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.llm.near_dedup import near_groups
from tillstack.llm.tables import stored
from tillstack.sources.tables import read_table

# The lexicon is learned from at most this many labelled documents, chosen by a hash of the id.
TRAINING_DOCS = 40_000
TOXIC_FROM = 0.7
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")
SHORTEST_BEGINNING = 4
LONGEST_BEGINNING = 7

# Function words that the transducers read, in English, German, French and Spanish.
NEGATIONS = "not no never isn't aren't nicht kein keine nie ne pas jamais nunca tampoco".split()
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit dijo escribió llamó".split()
TARGETS = "you your he she they du dein ihr sie tu toi vous tú usted ellos".split()
THREATS = "kill hurt destroy töten umbringen vernichten tuer détruire matar destruir".split()

# Weight of a pattern before any labelled clause is seen, counted as PRIOR_DOCS documents.
PRIORS = {"insult": 0.8, "targeted insult": 0.9, "negated insult": 0.4, "reported insult": 0.4, "threat": 0.8}
PRIOR_DOCS = 4

# Transitions of the composed transducer: what a clause means after one more kind of word.
# Negation and report only count when they come before the insult or threat.
SYMBOLS = {**dict.fromkeys(NEGATIONS, "negation"), **dict.fromkeys(REPORTS, "report"), **dict.fromkeys(TARGETS, "target")}
STEPS = {
    ("start", "negation"): "negation", ("start", "report"): "report", ("start", "target"): "target",
    ("target", "negation"): "negation", ("target", "report"): "report",
    ("negation", "report"): "report",
    ("start", "insult"): "insult", ("target", "insult"): "targeted insult",
    ("negation", "insult"): "negated insult", ("report", "insult"): "reported insult",
    ("insult", "target"): "targeted insult",
    ("target", "threat"): "half threat", ("start", "threat"): "half threat", ("half threat", "target"): "threat",
    ("half threat", "insult"): "targeted insult",
    # A further insult that nothing weakens outweighs a weakened one.
    ("negated insult", "insult"): "insult", ("reported insult", "insult"): "reported insult",
}


@dataclass
class Grammar:
    """The learned lexicon and pattern weights; ``rest`` scores documents without any match."""

    insults: set[str] = field(default_factory=set)
    beginnings: set[str] = field(default_factory=set)
    weights: dict[str, float] = field(default_factory=lambda: dict(PRIORS))
    rest: float = 0.0

    def is_insult(self, word: str) -> bool:
        return word in self.insults or any(
            word[:n] in self.beginnings for n in range(SHORTEST_BEGINNING, min(LONGEST_BEGINNING, len(word)) + 1))

    def finder(self) -> ahocorasick.Automaton:
        """Finds places that may start an insult or threat in one pass over a text."""
        automaton = ahocorasick.Automaton()
        for term in {*self.insults, *self.beginnings, *THREATS}:
            automaton.add_word(term, len(term))
        automaton.make_automaton()
        return automaton

    def clause_pattern(self, clause: str) -> str | None:
        """What the composed transducers make of a clause; None if nothing toxic is said."""
        state = "start"
        for word in WORD.findall(clause):
            symbol = "threat" if word in THREATS else "insult" if self.is_insult(word) else SYMBOLS.get(word)
            state = STEPS.get((state, symbol), state)
        return state if state in self.weights else None

    def patterns(self, text: str | None, finder: ahocorasick.Automaton) -> Counter:
        """The matched clauses of a text by pattern."""
        text, found, done = (text or "").lower(), Counter(), -1
        for end, length in finder.iter(text):
            first = end - length + 1
            if first < done or first and WORD.match(text[first - 1]):
                continue
            # The last clause's end mark may be the one that starts this clause.
            start = 1 + max(text.rfind(mark, max(done, 0), first) for mark in ".!?;:\n")
            stop = CLAUSE_END.search(text, end)
            done = stop.start() if stop else len(text)
            if pattern := self.clause_pattern(text[start:done]):
                found[pattern] += 1
        return found

    def score(self, found: Counter) -> float:
        """Chance that a document with these clauses is toxic, each clause an independent sign."""
        clean = 1 - self.rest
        for pattern, times in found.items():
            clean *= (1 - self.weights[pattern]) ** times
        return 1 - clean


def word_signs(text: str) -> set[str]:
    """The words of a text and, marked with ``*``, their beginnings."""
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in range(SHORTEST_BEGINNING, min(LONGEST_BEGINNING, len(w)) + 1)}


def with_groups(docs: DataFrame) -> DataFrame:
    """Add ``group`` to distinct texts: equal for near copies, null for texts that resemble no other."""
    groups = near_groups(docs).select("key", F.hex("root").alias("group"))
    return docs.withColumn("key", F.unhex(F.md5("text"))).join(groups, "key", "left").drop("key")


def count_signs(docs: DataFrame, among: set[str] | None = None) -> DataFrame:
    """(sign, docs): in how many texts each sign, or each of ``among``, occurs.

    Texts of one ``group`` count as one text; those without a group count singly.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: defaultdict = defaultdict(Counter)
            for text, group in zip(batch["text"], batch["group"]):
                found[group].update(word_signs(text) if among is None else word_signs(text) & among)
            rows = [(sign, group, n) for group, signs in found.items() for sign, n in signs.items()]
            if rows:
                yield pd.DataFrame(rows, columns=["sign", "group", "docs"])

    counted = docs.select("text", "group").mapInPandas(count, "sign string, group string, docs bigint")
    once = F.when(F.col("group").isNull(), F.col("docs")).otherwise(1)
    return counted.groupBy("sign", "group").agg(F.sum("docs").alias("docs")).groupBy("sign").agg(F.sum(once).alias("docs"))


def independent_signs(toxic: DataFrame, telling: set[str], least: int) -> list[str]:
    """The signs that mark toxic texts on their own.

    Of a word and its beginnings, the one that marks most texts stays, the longest if equal; a
    shorter one must mark ``least`` further texts.  Texts of one ``group`` count as one.  The
    texts are a bounded training sample.
    """

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"group": batch["group"], "signs": [sorted(word_signs(text) & telling) for text in batch["text"]]})

    marked = toxic.select("text", "group").mapInPandas(marks, "group string, signs array<string>").toPandas()
    texts: dict[str, set[int | str]] = {}
    for number, (group, signs) in enumerate(zip(marked["group"], marked["signs"])):
        for sign in signs:
            texts.setdefault(sign, set()).add(group or number)

    def related(a: str, b: str) -> bool:
        a, b = a.rstrip("*"), b.rstrip("*")
        return a.startswith(b) or b.startswith(a)

    chosen: list[str] = []
    for sign in sorted(texts, key=lambda s: (-len(texts[s]), s[-1] == "*", -len(s), s)):
        kin = [c for c in chosen if related(c, sign)]
        if any(sign.startswith(c[:-1]) for c in kin if c[-1] == "*"):
            continue
        if len(texts[sign].difference(*(texts[c] for c in kin))) >= least:
            chosen.append(sign)
    return chosen


def learn_grammar(labelled: DataFrame) -> Grammar:
    """Learn from rows of (text, toxic).  Equal texts count once; without toxic rows nothing matches.

    A sign enters the lexicon if toxic documents hold it so often that, among all signs tried,
    chance would hardly produce one like it, and clean documents almost never hold it.  Near
    copies of a toxic text count once there: words that only they share say nothing of others.
    """
    labelled = stored(
        labelled.dropna(subset=["text", "toxic"]).groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-texts")
    toxic, clean = labelled.where("toxic = 1"), labelled.where("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    grammar = Grammar(rest=n_toxic / max(1, n_toxic + n_clean))
    if not n_toxic:
        return grammar
    toxic = stored(with_groups(toxic), "toxic-texts")
    n_groups = toxic.select(F.count_if(F.col("group").isNull()) + F.countDistinct("group")).first()[0]
    signs = stored(count_signs(toxic), "toxic-signs")
    doubt = math.log(100 * max(1, signs.count()))
    share = n_groups / (n_groups + n_clean + 1)
    least = max(3, math.ceil(doubt / -math.log(share)))
    often = {r["sign"]: r["docs"] for r in signs.where(F.col("docs") >= least).collect()}
    elsewhere = {r["sign"]: r["docs"] for r in count_signs(clean.withColumn("group", F.lit(None).cast("string")), set(often)).collect()}
    telling = {s for s, n in often.items() if elsewhere.get(s, 0) <= 0.02 * n}
    chosen = independent_signs(toxic, telling, least)
    grammar.insults = {s for s in chosen if s[-1] != "*"}
    grammar.beginnings = {s[:-1] for s in chosen if s[-1] == "*"}
    learned = grammar

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = learned.finder()
        for batch in batches:
            found = Counter((p, t) for text, t in zip(batch["text"], batch["toxic"]) for p in learned.patterns(text, finder) or ["none"])
            if found:
                yield pd.DataFrame([(p, int(t), n) for (p, t), n in found.items()], columns=["pattern", "toxic", "docs"])

    seen = labelled.mapInPandas(count, "pattern string, toxic int, docs bigint").groupBy("pattern").agg(
        F.sum("docs").alias("docs"), F.sum(F.col("docs") * F.col("toxic")).alias("toxic")).collect()
    for r in seen:
        if r["pattern"] == "none":
            grammar.rest = min(0.5, r["toxic"] / r["docs"])
        else:
            grammar.weights[r["pattern"]] = (r["toxic"] + PRIOR_DOCS * PRIORS[r["pattern"]]) / (r["docs"] + PRIOR_DOCS)
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``score`` (0 to 1, from ``text`` alone) and ``predicted``; columns of those names are replaced.

    Null and empty texts match nothing and get the score of unmatched documents.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        finder = grammar.finder()
        return pd.Series([grammar.score(grammar.patterns(t, finder)) for t in texts], dtype=float)

    columns = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*columns, score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity; a third, by checksum of the id, is held out of learning."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, sf_dir, "labels").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCS)
    )
    grammar = learn_grammar(docs.join(F.broadcast(labels), "doc_id").select("text", "toxic"))
    return score_toxicity(docs.withColumn("held_out", held_out), grammar).select("doc_id", "held_out", "score", "predicted")
