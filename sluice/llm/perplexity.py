"""Quality rules with an n-gram model: modified Kneser-Ney over bytes, and perplexity bands for each language.

The model is counted in Spark over all reference texts.  Tasks hold it in sorted arrays, one for each order, except for
the rare n-grams of the highest order: those stay in a table, which is joined with the places where texts have an
n-gram that the arrays lack.  So every n-gram counts, and the arrays don't follow the size of the corpus: there are at
most 2**24 n-grams of three bytes, and 1 / least_share frequent ones of four.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.session import materialize, release

from .tallies import Tally
from .tasks import annotate, bound_batches
from .words import Texts, covered, earlier, mix, repeated, slices

ORDER = 4
SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


def measures(texts: Texts) -> dict[str, np.ndarray]:
    """Counts that the rules judge: words, characters in words, symbols, repeated lines and repeated words."""
    line_ends = np.flatnonzero(texts.data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    worded = np.searchsorted(texts.spans[0], line_ends) > np.searchsorted(texts.spans[0], line_starts)
    text = np.searchsorted(texts.bounds, line_starts[worded], "right") - 1
    lines = texts.hashes_of(line_starts[worded], line_ends[worded]) ^ mix(text.astype(np.uint64))
    different = text[np.unique(lines, return_index=True)[1]]
    starts, windows = texts.windows(8)
    again = starts[repeated(windows ^ mix(texts.text_of_word[starts].astype(np.uint64)))]
    n = len(texts)
    return {
        "n_words": texts.n_words, "word_chars": texts.per_text(texts.in_word & (texts.data & 0xC0 != 0x80)),
        "n_symbols": texts.per_text(SYMBOLS[texts.data]), "n_dup_lines": np.bincount(text, minlength=n) - np.bincount(different, minlength=n),
        "n_repeat_words": np.bincount(texts.text_of_word[covered(again, 8, len(texts.hashes))], minlength=n),
    }


def grams(stream: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER - 1 before it, as one number."""
    out = stream.astype(np.int64)
    for place, before in enumerate(earlier(stream, ORDER - 1), 1):
        out |= before.astype(np.int64) << 8 * place
    return out


def is_reference(texts: Texts) -> np.ndarray:
    """Texts to learn from: 20 words or more, less than a symbol in ten words, capitals under 30 % of A to Z."""
    capitals = texts.per_text((texts.data >= 65) & (texts.data <= 90))
    small = texts.per_text((texts.data >= 97) & (texts.data <= 122))
    return (texts.n_words >= 20) & (10 * texts.per_text(SYMBOLS[texts.data]) < texts.n_words) & (10 * capitals <= 3 * (capitals + small))


class Model:
    """Probabilities of n-grams and weights of contexts in sorted arrays, by order.

    ``rare`` is a table of the grams of the highest order, with their counts n, that the arrays leave out.
    """

    def __init__(self):
        self.keys, self.chances, self.contexts, self.totals, self.rest, self.discounts = [], [], [], [], [], []
        self.rare: DataFrame | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rare": None}  # tasks get the arrays only

    def look_up(self, grams: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each gram's last byte after those before it, and which grams the arrays of ``order`` lack."""
        if not order:
            return np.full(len(grams), 1 / 256), np.zeros(0, np.int64)
        keys, found = self.keys[order - 1], np.zeros(len(grams))
        at = np.minimum(np.searchsorted(keys, grams), max(0, len(keys) - 1))
        hit = keys[at] == grams if len(keys) else np.zeros(len(grams), bool)
        found[hit] = self.chances[order - 1][at[hit]]
        missed = np.flatnonzero(~hit)
        if len(missed):
            found[missed] = self.shorter(grams[missed], order)
        return found, missed

    def shorter(self, grams: np.ndarray, order: int) -> np.ndarray:
        """The part of each gram's probability that comes from shorter grams."""
        context, contexts = grams >> 8, self.contexts[order - 1]
        at = np.minimum(np.searchsorted(contexts, context), max(0, len(contexts) - 1))
        weight = np.where(contexts[at] == context, self.rest[order - 1][at], 1.0) if len(contexts) else 1.0
        return weight * self.look_up(grams & ((1 << 8 * (order - 1)) - 1), order - 1)[0]

    def own(self, grams: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
        """The part of each gram's probability that comes from its own count."""
        totals = self.totals[order - 1][np.searchsorted(self.contexts[order - 1], grams >> 8)]
        return (counts - self.discounts[order - 1][np.minimum(counts, 3) - 1]) / totals

    def add_order(self, grams: tuple[np.ndarray, np.ndarray], contexts: tuple[np.ndarray, ...], discounts: np.ndarray) -> None:
        """The next order: grams and their counts; contexts, the sum of their counts, and how many grams they have
        with a count of 1, 2 and more, which ``discounts`` are for."""
        (keys, counts), (context, totals, *few) = (tuple(x[np.argsort(part[0])] for x in part) for part in (grams, contexts))
        self.contexts.append(context)
        self.totals.append(totals)
        self.rest.append(np.maximum(sum(d * n for d, n in zip(discounts, few)) / totals, 1e-9))
        self.discounts.append(discounts)
        order = len(self.contexts)
        self.chances.append(self.own(keys, counts, order) + self.shorter(keys, order))
        self.keys.append(keys)


def train(docs: DataFrame, text: str = "text", least_share: float = 5e-7) -> Model:
    """Count all reference texts; lower orders count in how many contexts a gram occurs.

    Grams of the highest order with less than ``least_share`` of all its counts stay in the table ``rare``.
    """
    bound_batches(docs)

    def count(batches):
        tally = Tally()
        for batch in batches:
            for texts in slices(batch.column(0)):
                stream, starts = texts.stream()
                tally.add(grams(stream)[np.repeat(is_reference(texts), np.diff(starts))])
        yield from tally.batches(["gram", "n"])

    counts = {ORDER: materialize(docs.select(F.col(f"`{text}`")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = counts[order + 1].groupBy(F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")).agg(F.count("*").alias("n"))
    model = Model()
    for order in range(1, ORDER + 1):
        table = counts[order]
        total, *few = table.agg(F.sum("n"), *(F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))).first()
        contexts = table.groupBy(F.shiftright("gram", 8).alias("context")).agg(
            F.sum("n").alias("total"), *(F.count_if(having).alias(name) for name, having in (
                ("once", F.col("n") == 1), ("twice", F.col("n") == 2), ("more", F.col("n") > 2))))
        frequent = F.col("n") >= (least_share * (total or 0) if order == ORDER else 0)
        model.add_order(*(tuple(c.to_numpy() for c in part.toArrow().columns) for part in (table.filter(frequent), contexts)), discounts(*few))
    model.rare = table.filter(~frequent)
    return model


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take off counts of 1, 2 and 3 or more, from how many grams occur once, twice, three and four times."""
    if not n1 or not n2 or not n3:
        return np.array([0.5, 1.0, 1.5])
    base = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * base * n2 / n1, 2 - 3 * base * n3 / n2, 3 - 4 * base * n4 / n3], 0, [1, 2, 3])


def judge(docs: DataFrame, model: Model, keep: list[str], text: str = "text", lang: str = "lang", reach: float = 4.0) -> DataFrame:
    """The columns ``keep`` of every document, its measures, perplexity, base_failed and kept.

    A text fails the base rules with fewer than 20 words, or with more than 30 % of them in repeated windows of eight.
    Others are kept if their perplexity is in the band of their language (null is one too): around the median of the
    language, ``reach`` times the distance of its quartiles to either side.  Since short texts vary more, distances
    are measured in the spread that a text of its length has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        held = shared.value

        def run(batch):
            parts, lacking = [], []
            for texts in slices(batch.column(text)):
                stream, starts = texts.stream()
                found = measures(texts)
                places = grams(stream)
                chances, missed = held.look_up(places)
                found["log_perplexity"] = -np.add.reduceat(np.log(chances), starts[:-1]) / np.diff(starts)
                found["_bytes"] = np.diff(starts)
                parts.append(list(found.values()))
                lacking.append(pa.ListArray.from_arrays(np.searchsorted(missed, starts).astype(np.int32), pa.array(places[missed])))
            return [*(np.concatenate(x) for x in zip(*parts)), pa.concat_arrays(lacking)]
        return run

    def gain(batches):
        held = shared.value
        for batch in batches:
            keys, counts = (c.to_numpy() for c in batch.columns)
            added = np.log1p(held.own(keys, counts, ORDER) / held.shorter(keys, ORDER))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(added)], ["gram", "gain"])

    fields = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double, "
              "_bytes long, _missed array<long>")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    first = materialize(annotate(docs.withColumn("_lang", F.col(f"`{lang}`")), [*keep, "_lang"], fields, start, [text])
                        .withColumns({"base_failed": failed, "_row": F.monotonically_increasing_id()}))
    # Rare grams make a text likelier than the arrays alone say.
    gains = (first.select("_row", F.explode("_missed").alias("gram")).join(model.rare.mapInArrow(gain, "gram long, gain double"), "gram")
             .groupBy("_row").agg(F.sum("gain").alias("_gain")))
    scored = materialize(first.drop("_missed").join(gains, "_row", "left")
                         .withColumn("log_perplexity", F.col("log_perplexity") - F.coalesce("_gain", F.lit(0.0)) / F.col("_bytes"))
                         .drop("_row", "_gain", "_bytes"))
    release(first)
    good = scored.filter("not base_failed")
    middle = good.groupBy(F.col("_lang").alias("_band")).agg(F.percentile_approx("log_perplexity", 0.5, 10000).alias("_middle"))
    off = (F.col("log_perplexity") - F.col("_middle")) / F.sqrt(F.lit(LENGTH_FREE) + 1 / F.greatest("n_words", F.lit(1)))
    same = F.col("_lang").eqNullSafe(F.col("_band"))
    quartiles = good.join(middle, same).groupBy("_band", "_middle").agg(F.percentile_approx(off, [0.25, 0.75], 10000).alias("_quartiles"))
    width = reach * (F.col("_quartiles")[1] - F.col("_quartiles")[0])
    inside = off.between(F.col("_quartiles")[0] - width, F.col("_quartiles")[1] + width)
    return scored.join(quartiles, same, "left").select(
        *(c for c in scored.columns if c not in ("_lang", "log_perplexity")), F.exp("log_perplexity").alias("perplexity"),
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


LENGTH_FREE = 0.002  # variance between long texts, relative to that of a text of one word


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the base rules and by the perplexity band of its language."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(docs, train(docs), ["doc_id"])
