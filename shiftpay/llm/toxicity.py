"""Toxicity scored by clause with composed finite-state patterns."""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shiftpay.storage import written

SAMPLE = 20_000        # labelled documents learned from, at most
STEMS = (4, 5, 6, 7)   # lengths of word beginnings that can mark an insult
EVIDENCE = 14.0        # least log-likelihood ratio of an insult: about one in a million by chance
REMEMBERED = 1 << 18   # words whose letter a task remembers
PRECISION = 0.9        # least share of toxic documents among those with an insult

# Common words for the person addressed or spoken of, for denial, for speech that is
# only reported, and for violence, in the languages of the corpus.
TARGETS = """you your yours yourself he him she her they them these those du dich dir dein ihr euch er sie tu toi te
vous ton votre il elle ils elles tú ti usted ustedes él ella ellos ellas""".split()
DENIALS = "not never no neither nor isn't aren't wasn't nicht nie kein keine ne pas jamais aucun nunca jamás ni".split()
REPORTS = """said says say told claims claimed called quoted wrote asked sagte sagt schrieb behauptet dit disait
écrit dijo dice escribió""".split()
THREATS = """kill hurt beat stab shoot strangle burn destroy murder töten umbringen schlagen erschießen tuer frapper
matar golpear""".split()

WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)?")
# A colon ends a clause, unless it opens what somebody is reported to have said.
CLAUSE = re.compile(rf"[.!?;\n]+|:{''.join(f'(?<!{r}:)' for r in REPORTS)}")

# Transducers over the words' letters (I insult, V violence, T target, N denial, R report, o other), each
# rewriting what the one before it left: reported speech covers the rest of its clause, a denial the next four
# words, and a target within five words makes an insult or violence personal.
TRANSDUCERS = [
    (re.compile(r"(?<=R)([^R]*)"), lambda m: m[1].replace("I", "q").replace("V", "o")),
    (re.compile(r"(?<=N)(.{1,4})"), lambda m: m[1].replace("I", "n").replace("V", "o")),
    (re.compile(r"(?<=T)(.{0,5}?)I"), r"\1D"),
    (re.compile(r"I(?=.{0,5}T)"), "D"),
    (re.compile(r"(?<=T)(.{0,5}?)V|V(?=.{0,5}T)"), lambda m: (m[1] or "") + "X"),
]
OUTCOMES = "DXInq"  # personal insult, threat, other insult, denied insult, reported insult


class Grammar(NamedTuple):
    insults: frozenset[str]     # words, and word beginnings followed by '*'
    weights: dict[str, float]   # of each outcome, and of '' for a text without one


class Letters(dict):
    """The letter of each word; remembers the words seen, up to REMEMBERED."""

    def __init__(self, insults: frozenset[str]):
        super().__init__()
        self.insults = insults
        self.cues = {**dict.fromkeys(TARGETS, "T"), **dict.fromkeys(DENIALS, "N"),
                     **dict.fromkeys(REPORTS, "R"), **dict.fromkeys(THREATS, "V")}

    def __missing__(self, word: str) -> str:
        if len(self) >= REMEMBERED:
            self.clear()
        insult = word in self.insults or any(f"{word[:n]}*" in self.insults for n in STEMS if len(word) >= n)
        self[word] = letter = "I" if insult else self.cues.get(word, "o")
        return letter


def clause_outcomes(text: str, letters: Letters) -> set[str]:
    """What the transducers find in the text's clauses."""
    found: set[str] = set()
    for clause in CLAUSE.split(text.lower()):
        tape = "".join(map(letters.__getitem__, WORD.findall(clause)))
        if "I" in tape or "V" in tape:
            for pattern, output in TRANSDUCERS:
                tape = pattern.sub(output, tape)
            found |= set(OUTCOMES) & set(tape)
    return found


def strongest(found: set[str], weights: dict[str, float]) -> float:
    """The clause with the greatest weight decides."""
    return max((weights[o] for o in found), default=weights[""])


def learn_insults(labelled: DataFrame) -> frozenset[str]:
    """Words and word beginnings that mark toxic documents in ``labelled`` (text, toxic).

    Copies of a toxic document would make all its rare words look like insults.
    So documents with the same least words under two random orders, as near
    copies have, are counted as one.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}'’]+"), lambda w: w != ""))
    stems = [F.transform(F.filter("words", lambda w, n=n: F.length(w) >= n),
                         lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*"))) for n in STEMS]
    copies = F.struct(*(F.array_min(F.transform("words", lambda w, k=k: F.xxhash64(w, F.lit(k)))) for k in (1, 2)))
    docs = labelled.select("toxic", words.alias("words")).withColumn("copies", F.xxhash64(copies))
    total = docs.groupBy("copies").agg(F.max("toxic").alias("toxic")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    if not total.toxic or total.toxic == total.n:
        return frozenset()
    rate = total.toxic / total.n
    share = F.col("toxic") / F.col("n")
    clean = F.col("n") - F.col("toxic")
    ratio = (F.col("toxic") * F.log(share / rate)
             + F.when(clean > 0, clean * F.log((1 - share) / (1 - rate))).otherwise(0))
    terms = (docs.select("toxic", "copies", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term"))
             .groupBy("term", "copies").agg(F.max("toxic").alias("toxic"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
             .filter((F.col("toxic") > 0) & (share >= PRECISION)).filter(ratio >= EVIDENCE))
    return frozenset(r.term for r in terms.select("term").collect())


def learn_grammar(labelled: DataFrame) -> Grammar:
    """Insults and the weight of each outcome, from at most SAMPLE labelled documents (text, toxic).

    An outcome weighs as much as the share of toxic documents among those with
    it, held near 0.9 for direct and near 0.5 for denied or reported insults
    until there is evidence.
    """
    insults = learn_insults(labelled)
    letters = Letters(insults)

    @F.arrow_udf(StringType())
    def outcomes(texts: pa.Array) -> pa.Array:
        return pa.array(["".join(sorted(clause_outcomes(t.as_py() or "", letters))) for t in texts], pa.string())

    seen = {r.found: (r.toxic, r.n) for r in labelled.select("toxic", outcomes("text").alias("found"))
            .groupBy("found").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()}
    weights = {}
    for outcome, start in zip(["", *OUTCOMES], (0.1, 0.9, 0.9, 0.9, 0.5, 0.5)):
        rows = [v for found, v in seen.items() if (outcome in found if outcome else not found)]
        toxic, n = sum(t for t, _ in rows), sum(n for _, n in rows)
        weights[outcome] = (toxic + 4 * start) / (n + 4)
    return Grammar(insults, weights)


def toxicity(grammar: Grammar) -> Column:
    """The score of column ``text``, from 0 to 1."""
    letters = Letters(grammar.insults)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([strongest(clause_outcomes(t.as_py() or "", letters), grammar.weights)
                         for t in texts], pa.float64())

    return score("text")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of every document: ``doc_id``, ``score``.

    Learns from the documents that ``labels`` (``doc_id``, ``toxic``) marks, or
    from 20,000 of them picked by a hash of their ids.  Null and empty texts get
    the score of a text without insults.  Labels without a document are ignored,
    of several labels of a document the greatest counts, and every row of
    ``docs`` gives one row.
    """
    picked = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    # At most SAMPLE ids and labels, so a broadcast is small whatever the corpus.
    labelled = written(docs.filter("text is not null").join(F.broadcast(picked), "doc_id").select("text", "toxic"),
                       "labelled-texts")
    return docs.select("doc_id", toxicity(learn_grammar(labelled)).alias("score"))
