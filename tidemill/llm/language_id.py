"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of its characters given the three before them.  The
probabilities of all languages stand side by side in one table per order, found by
binary search over sorted hashes.  A text gets the language whose model needs the
fewest nats per character; if even that one needs far more than it does for texts of
its language, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.characters import codes, letters, run_hashes, sums
from tidemill.llm.lookup import in_portions

ORDER = 4
DISCOUNT = 0.75
TEXTS_PER_LANGUAGE = 800  # bound of the sample that the models are fitted on
BYTES_AT_ONCE = 200_000
UNKNOWN = "und"


def _plain(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with one 0 between words, texts back to back, and the length of each.

    Every text begins with ORDER - 1 zeros; one without letters has no others.
    """
    pad = "\0" * (ORDER - 1)
    points, lengths = codes([pad + text + "\0" for text in texts])
    points = letters()[points]
    keep = np.append(True, (points[1:] != 0) | (points[:-1] != 0)) if len(points) else np.empty(0, bool)
    starts = np.cumsum(lengths) - lengths
    for k in range(ORDER - 1):
        keep[starts + k] = True
    return points[keep], np.add.reduceat(keep, starts).astype(np.int64) if len(starts) else lengths


@dataclass
class LanguageModels:
    """Log probabilities of all languages, for scoring texts."""

    names: list[str]
    grams: list[np.ndarray]   # per order, sorted hashes of the runs seen in any language
    chance: list[np.ndarray]  # per order, log probability of a run's last character, a column per language
    above: list[np.ndarray]   # per order, log weight of the next lower order after these characters
    unseen: float
    usual: np.ndarray         # nats per character of texts in their own language
    spread: np.ndarray        # their standard deviation between texts, and per character

    def nats(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and its number of characters."""
        points, lengths = _plain(texts)
        at = np.ones(len(points), bool)
        starts = np.cumsum(lengths) - lengths
        for k in range(ORDER - 1):
            at[starts + k] = False
        at = np.flatnonzero(at)
        own = lengths - (ORDER - 1)
        cost = np.zeros((len(at), len(self.names)), np.float32)
        left = np.arange(len(at))
        for order in range(ORDER, 0, -1):
            hashes = run_hashes(points, order)[at[left] - order + 1]
            found = np.minimum(np.searchsorted(self.grams[order - 1], hashes), len(self.grams[order - 1]) - 1)
            known = self.grams[order - 1][found] == hashes
            if known.all():
                cost[left] -= self.chance[order - 1][found]
                break
            cost[left[known]] -= self.chance[order - 1][found[known]]
            left = left[~known]
            if order == 1:
                cost[left] -= self.unseen
                break
            before = run_hashes(points, order - 1)[at[left] - order + 1]
            found = np.minimum(np.searchsorted(self.grams[order - 2], before), len(self.grams[order - 2]) - 1)
            known = self.grams[order - 2][found] == before
            cost[left[known]] -= self.above[order - 2][found[known]]
        return sums(cost, own) / np.maximum(own, 1)[:, None], np.where(own > 1, own, 0)

    def judge(self, texts: list[str]) -> pa.StructArray:
        """``lang``, ``score`` (0 to 1) and ``accepted`` of each text."""
        if not self.names or not texts:
            return _judgements([UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool))
        nats, size = self.nats(texts)
        best = nats.argmin(axis=1)
        least = nats[np.arange(len(nats)), best]
        # how much likelier than the others, counting at most 50 characters as independent
        chance = 1 / np.exp((least[:, None] - nats) * np.minimum(size, 50)[:, None]).sum(axis=1)
        some = size > 0
        between, single = self.spread[:, best]
        limit = self.usual[best] + 6 * between + 8 * single / np.sqrt(np.maximum(size, 1))
        return _judgements(np.where(some, np.array(self.names, object)[best], UNKNOWN),
                           np.where(some, chance, 0.0), some & (least <= limit))


def _judgements(lang: list[str] | np.ndarray, score: np.ndarray, accepted: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)],
                                      ["lang", "score", "accepted"])


def fit_models(texts: list[str], langs: list[str]) -> LanguageModels:
    """Fit a model per language; every fifth text only sets what is usual for its language."""
    names = sorted(set(langs))
    runs: list[list[tuple]] = [[] for _ in range(ORDER)]
    spare: list[list[str]] = []
    for name in names:
        mine = [text for text, lang in zip(texts, langs, strict=True) if lang == name]
        spare.append(mine[::5])
        points, _ = _plain([text for k, text in enumerate(mine) if k % 5] or mine)
        longest = None
        for order in range(ORDER, 0, -1):
            grams = run_hashes(points, order)
            grams, first, seen = np.unique(grams, return_index=True, return_counts=True)
            if longest is not None:  # lower orders count in how many contexts a run occurs
                longer = run_hashes(points, order)[longest + 1]
                kinds, seen_in = np.unique(longer, return_counts=True)
                seen = np.zeros(len(grams))
                seen[np.searchsorted(grams, kinds)] = seen_in
            longest = first
            before = run_hashes(points, order - 1)[first] if order > 1 else np.zeros(len(first), np.uint64)
            last = run_hashes(points, order - 1)[first + 1] if order > 1 else before
            runs[order - 1].append((grams, seen.astype(float), before, last))
    alphabet = len(np.unique(np.concatenate([r[0] for r in runs[0]]))) + 1 if names else 1
    unseen = -np.log(1000.0 * alphabet)
    grams, chance, above = [], [], []
    for order in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([r[0] for r in runs[order - 1]])) if names else np.empty(0, np.uint64)
        before, last = np.zeros((2, len(keys)), np.uint64)
        for own, _, own_before, own_last in runs[order - 1]:
            at = np.searchsorted(keys, own)
            before[at], last[at] = own_before, own_last
        table = np.empty((len(keys), len(names)), np.float32)
        weights = np.zeros((len(grams[-1]) if grams else 1, len(names)), np.float32)
        for k, (own, seen, own_before, _) in enumerate(runs[order - 1]):
            contexts, of, kinds = np.unique(own_before, return_inverse=True, return_counts=True)
            total = np.bincount(of, seen)
            share = np.zeros(len(keys))
            share[np.searchsorted(keys, own)] = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[of], 1)
            weight = np.minimum(DISCOUNT * kinds / np.maximum(total, 1), 1)
            if order == 1:
                table[:, k] = np.log(share + weight[0] / alphabet)
                continue
            weights[np.searchsorted(grams[-1], contexts), k] = np.log(np.maximum(weight, 1e-6))
            lower = chance[-1][np.searchsorted(grams[-1], last), k]
            held = weights[np.searchsorted(grams[-1], before), k]
            table[:, k] = np.log(share + np.exp(held + lower))
        if order > 1:
            above.append(weights)
        grams.append(keys)
        chance.append(table)
    models = LanguageModels(names, grams, chance, above, unseen, np.zeros(len(names)), np.ones((2, len(names))))
    for k, mine in enumerate(spare):
        nats, size = models.nats(mine)
        long = size >= np.median(size)
        models.usual[k] = nats[long, k].mean()
        models.spread[0, k] = max(0.1, nats[long, k].std())
        models.spread[1, k] = max(1.0, (np.abs(nats[:, k] - models.usual[k]) * np.sqrt(size)).std())
    return models


def learn_languages(docs: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Fit models on at most TEXTS_PER_LANGUAGE whole texts of each language.

    The texts are drawn by a hash of their id from the rows where ``learn_from`` holds
    and neither text nor language is null.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    known = known if learn_from is None else known.where(learn_from)
    ids = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(64)))
    # first within parts of a language, so that a common one does not meet in one task
    for group in (["lang", "part"], ["lang"]):
        drawn = Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id")
        ids = ids.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= TEXTS_PER_LANGUAGE)
    sample = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(ids), "id").orderBy("lang", "n").select("text", "lang").toPandas()
    return fit_models(sample["text"].tolist(), sample["lang"].tolist())


def language(text: Column | str, models: LanguageModels, df: DataFrame) -> Column:
    """Struct of ``lang``, ``score`` and ``accepted`` for each whole text.

    A text that is null or has no letter gets ``und``, score 0, and is not accepted.
    """
    shipped = df.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("lang string, score double, accepted boolean")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [[], *in_portions(batch, BYTES_AT_ONCE)]
            yield pa.concat_arrays([shipped.value.judge(part) for part in parts])

    return judge.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
