"""Gibbs sampling for a hierarchical Pitman-Yor n-gram model (Chinese restaurant process).

Each context is a restaurant, each token a customer and each word a dish. Every table adds one
customer to the parent restaurant, whose context drops the oldest word, up to a single root. See
Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes" (2006).

Predictions depend on a seating arrangement only through the table count of each dish, so those
counts are sampled directly, marginalizing out the arrangements with Stirling numbers as in Buntine
and Hutter, "A Bayesian view of the Poisson-Dirichlet process" (2010). Given one auxiliary Gamma
variable per restaurant, its dishes are conditionally independent and are all sampled at once.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trialveil.llm.arrays import GOLDEN_RATIO_64, mix64, factorize, owners, run_offsets

# Table counts are sampled exactly for up to this many customers. Must be a power of two.
MAX_EXACT_CUSTOMERS = 128
NEWTON_STEPS = 12
NEGLIGIBLE_LOG_WEIGHT = -60

# Per-key counts from one partition. For a word: its training ``count`` and its table count one
# level below the root (``served``). For a context: its ``customers`` and ``tables``.
COUNTS_DTYPE = np.dtype(
    [("key", "u8"), *((f, "i8") for f in ("count", "served", "customers", "tables"))]
)

# Per-key counts summed over all partitions, plus the word's ``weight`` at the root.
TOTALS_DTYPE = np.dtype(
    [*((f, "i8") for f in ("count", "customers", "tables")), ("weight", "f8")]
)


@dataclass(frozen=True)
class PitmanYorPrior:
    """Hyperparameters shared by all restaurants: a discount in (0, 1) and a positive strength."""

    discount: float = 0.75
    strength: float = 1.0

    def share_of_parent(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the backoff weight: the probability that the next customer opens a new table."""
        return (self.strength + self.discount * tables) / (self.strength + customers)

    def draw_rate(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary Gamma variable.

        Multiplying it by a dish's parent probability gives the weight of each table of that dish.
        """
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + tables
        )


@dataclass(frozen=True)
class RootStats:
    """Training data size and totals of the root restaurant, whose base distribution is uniform.

    The base distribution covers the vocabulary plus one entry for out-of-vocabulary words.
    """

    n_words: int
    n_tokens: int
    customers: int
    tables: int

    def chances(self, weights: np.ndarray, prior: PitmanYorPrior) -> np.ndarray:
        backoff_prob = prior.share_of_parent(self.customers, self.tables) / (
            self.n_words + 1
        )
        return weights / (prior.strength + self.customers) + backoff_prob


def extend_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash key of each word sequence after appending one word."""
    return mix64(keys * GOLDEN_RATIO_64 + words)


def context_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the hash keys of each n-gram's contexts, from one preceding word up to all of them."""
    keys = [ngrams[:, -2]]
    for column in range(ngrams.shape[1] - 3, -1, -1):
        keys.append(extend_keys(keys[-1], ngrams[:, column]))
    return keys


def gram_keys(ngrams: np.ndarray) -> np.ndarray:
    return extend_keys(context_keys(ngrams)[-1], ngrams[:, -1])


@dataclass(frozen=True)
class NgramPartition:
    """A partition of n-grams, stored as dishes per level from the shortest context to the longest.

    ``keys`` holds word and context hashes. Per level, ``restaurants`` maps each dish to its
    context's index in ``keys``, and ``parents`` maps it to the same dish one level up or, on the
    first level, to its word's index in ``keys``. ``counts`` holds the last level's training counts.
    """

    keys: np.ndarray
    counts: np.ndarray
    restaurants: Sequence[np.ndarray]
    parents: Sequence[np.ndarray]

    @classmethod
    def of_grams(cls, ngrams: np.ndarray, counts: np.ndarray) -> NgramPartition:
        """Build a partition from rows of word hashes and their counts, summing duplicate rows."""
        keys, key_indices = factorize(
            np.concatenate([ngrams[:, -1], *context_keys(ngrams)])
        )
        dish, *contexts = key_indices.reshape(ngrams.shape[1], -1)
        restaurants, parents = [], []
        for context in contexts:
            restaurant, parent, dish = _factorize_pairs(context, dish)
            restaurants.append(restaurant)
            parents.append(parent)
        return cls(
            keys, _sum_by_group(dish, counts, len(parents[-1])), restaurants, parents
        )

    def split(self) -> tuple[NgramPartition, NgramPartition]:
        """Split into the dishes with only one possible seating on every level, and the rest."""
        ancestors = [np.arange(len(self.parents[0]))]
        for parents in self.parents[1:]:
            ancestors.append(ancestors[-1][parents])
        is_fixed = _sum_by_group(ancestors[-1], self.counts, len(ancestors[0])) <= 1
        fixed = [np.flatnonzero(is_fixed[dishes]) for dishes in ancestors]
        free = [np.flatnonzero(~is_fixed[dishes]) for dishes in ancestors]
        return self._part(fixed), self._part(free)

    def _part(self, dishes: Sequence[np.ndarray]) -> NgramPartition:
        restaurants = [
            column.take(indices) for column, indices in zip(self.restaurants, dishes)
        ]
        words, *parents = (
            column.take(indices) for column, indices in zip(self.parents, dishes)
        )
        is_used = np.zeros(len(self.keys), bool)
        is_used[np.concatenate([words, *restaurants])] = True
        new_key_index = np.cumsum(is_used) - 1
        parents = [new_key_index[words], *map(np.searchsorted, dishes, parents)]
        restaurants = [new_key_index[column] for column in restaurants]
        return NgramPartition(
            self.keys[is_used], self.counts.take(dishes[-1]), restaurants, parents
        )

    def to_arrays(self) -> list[np.ndarray]:
        deltas = [
            np.diff(sorted_indices, prepend=0) for sorted_indices in self.restaurants
        ]
        return [self.keys.view(np.int64), self.counts, *deltas, *self.parents]

    @classmethod
    def from_arrays(cls, arrays: Sequence[np.ndarray]) -> NgramPartition:
        keys, counts, *rest = arrays
        deltas = rest[: len(rest) // 2]
        parents = rest[len(rest) // 2 :]
        return cls(keys.view(np.uint64), counts, list(map(np.cumsum, deltas)), parents)

    def words(self) -> np.ndarray:
        """Return the index in ``keys`` of the word of each last-level dish."""
        words = self.parents[0]
        for parents in self.parents[1:]:
            words = words[parents]
        return words

    def gram_keys(self) -> np.ndarray:
        return extend_keys(self.keys[self.restaurants[-1]], self.keys[self.words()])

    def first_seating(self, prior: PitmanYorPrior) -> list[np.ndarray]:
        """Return initial table counts per level, following the prior's power-law growth."""
        tables: list = [None] * len(self.parents)
        for level in reversed(range(len(tables))):
            tables[level] = level_tables = self._customers(tables, level).copy()
            free = np.flatnonzero(level_tables > 1)
            level_tables[free] = np.ceil(level_tables[free] ** prior.discount)
        return tables

    def report(self, tables: Sequence[np.ndarray]) -> np.ndarray:
        key_counts = np.zeros(len(self.keys), COUNTS_DTYPE)
        key_counts["key"] = self.keys
        key_counts["count"] = _sum_by_group(self.words(), self.counts, len(key_counts))
        key_counts["served"] = _sum_by_group(
            self.parents[0], tables[0], len(key_counts)
        )
        customers = [self._customers(tables, level) for level in range(len(tables))]
        key_counts["customers"] = self._per_key(customers)
        key_counts["tables"] = self._per_key(tables)
        return key_counts

    def chances(
        self,
        tables: Sequence[np.ndarray],
        totals: np.ndarray,
        root: RootStats,
        prior: PitmanYorPrior,
        depth: int,
    ) -> np.ndarray:
        """Return the predictive probability of each dish with ``depth`` words of context.

        If ``depth`` is 0, return the root probability of each key instead.
        """
        probs = root.chances(totals["weight"], prior)
        for level in range(depth):
            restaurant = self.restaurants[level]
            discounted_counts = (
                self._customers(tables, level) - prior.discount * tables[level]
            )
            backoff = prior.share_of_parent(totals["customers"], totals["tables"])[
                restaurant
            ]
            backoff *= probs[self.parents[level]]
            probs = (
                discounted_counts / (prior.strength + totals["customers"])[restaurant]
                + backoff
            )
        return probs

    def sweep(
        self,
        tables: list[np.ndarray],
        totals: np.ndarray,
        root: RootStats,
        prior: PitmanYorPrior,
        rng: np.random.Generator,
    ) -> None:
        """Resample all table counts in place, longest contexts first, and update ``totals``."""
        for level in reversed(range(len(tables))):
            customers = self._customers(tables, level)
            free = np.flatnonzero(customers > 1)
            restaurant = self.restaurants[level][free]
            rates = prior.draw_rate(totals["tables"], rng)[restaurant]
            rates *= self.chances(tables, totals, root, prior, level)[
                self.parents[level][free]
            ]
            new_tables = customers.copy()
            new_tables[free] = draw_tables(customers[free], rates, prior.discount, rng)
            self._reseat(tables, totals, level, new_tables)

    def _reseat(
        self,
        tables: list[np.ndarray],
        totals: np.ndarray,
        level: int,
        new_tables: np.ndarray,
    ) -> None:
        """Set a level's table counts and propagate the change to ``totals`` and parent levels.

        A parent dish may lose customers, so its table count is capped at its new customer count.
        """
        delta, tables[level] = new_tables - tables[level], new_tables
        totals["tables"] += _sum_by_group(self.restaurants[level], delta, len(totals))
        if level:
            parent_restaurants = self.restaurants[level - 1][self.parents[level]]
            totals["customers"] += _sum_by_group(parent_restaurants, delta, len(totals))
            capped_tables = np.minimum(
                tables[level - 1], self._customers(tables, level - 1)
            )
            self._reseat(tables, totals, level - 1, capped_tables)

    def _customers(self, tables: Sequence[np.ndarray], level: int) -> np.ndarray:
        if level == len(self.parents) - 1:
            return self.counts
        return _sum_by_group(
            self.parents[level + 1], tables[level + 1], len(self.parents[level])
        )

    def _per_key(self, per_dish: Sequence[np.ndarray]) -> np.ndarray:
        return sum(
            _sum_by_group(*level, len(self.keys))
            for level in zip(self.restaurants, per_dish)
        )


def sum_counts_by_key(partial_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts summed by key, and each input row's index in the result."""
    keys, key_indices = factorize(partial_counts["key"])
    sums = np.empty(len(keys), COUNTS_DTYPE)
    sums["key"] = keys
    for name in COUNTS_DTYPE.names[1:]:
        sums[name] = _sum_by_group(key_indices, partial_counts[name], len(keys))
    return sums, key_indices


def sample_root_tables(
    partial_counts: np.ndarray,
    rate: float | None,
    prior: PitmanYorPrior,
    rng: np.random.Generator,
) -> tuple[np.ndarray, RootStats]:
    """Sample root table counts and return the totals per input row and these keys' root stats.

    ``partial_counts`` must include all rows for each of its keys. ``rate`` is the weight of a table
    at the root. If it is ``None``, each word gets a single table.
    """
    key_counts, key_indices = sum_counts_by_key(partial_counts)
    totals = np.zeros(len(key_counts), TOTALS_DTYPE)
    for name in ("count", "customers", "tables"):
        totals[name] = key_counts[name]
    customers = key_counts["served"]
    tables = np.minimum(customers, 1)
    if rate is not None:
        free = np.flatnonzero(customers > 1)
        rates = np.full(len(free), rate)
        tables[free] = draw_tables(customers[free], rates, prior.discount, rng)
    totals["weight"] = customers - prior.discount * tables
    sums = (
        np.count_nonzero(customers),
        totals["count"].sum(),
        customers.sum(),
        tables.sum(),
    )
    return totals.take(key_indices), RootStats(*map(int, sums))


def draw_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count t for each dish with c > 1 customers.

    The probability is proportional to S(c, t) * rate ** t, with S the generalized Stirling number.
    """
    tables = np.empty(len(customers), np.int64)
    stirling = log_stirling_numbers(MAX_EXACT_CUSTOMERS, discount).T.astype(
        np.float32, order="C"
    )
    _, size_class = np.frexp(customers - 1)
    for power in range(1, MAX_EXACT_CUSTOMERS.bit_length()):
        dishes = np.flatnonzero(size_class == power)
        candidates = np.arange(1, 2**power + 1)
        weights = stirling[candidates].take(customers.take(dishes), axis=1)
        weights += np.multiply.outer(
            candidates, np.log(rates.take(dishes)), dtype=np.float32
        )
        weights = np.exp(
            np.maximum(weights - weights.max(axis=0), NEGLIGIBLE_LOG_WEIGHT)
        )
        for prev_row, row in itertools.pairwise(weights):
            row += prev_row
        thresholds = rng.random(len(dishes), np.float32) * weights[-1]
        tables[dishes] = 1 + (weights < thresholds).sum(axis=0, dtype=np.int16)
    large = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[large] = _sample_table_counts_approx(
        customers[large], rates[large], discount, rng
    )
    return tables


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Return a lookup table of log generalized Stirling numbers.

    Entry [c, t] is the log of the total weight of all ways to seat c customers at t tables.
    """
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    table[0, 0] = 0
    for c in range(max_customers):
        table[c + 1, 1:] = table[c, :-1]
        existing_table_term = table[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        table[c + 1, 1 : c + 1] = np.logaddexp(
            table[c + 1, 1 : c + 1], existing_table_term
        )
    return table


def _sample_table_counts_approx(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    The count is Poisson, conditioned on the sum of the table sizes. The saddle point z solves
    ``rate * z * (1 - z) ** (discount - 1) = customers``; ``logit`` holds the logit of z.
    """
    target = logit = np.log(customers / rates)
    for _ in range(NEWTON_STEPS):
        softplus = np.logaddexp(0, logit)
        saddle = np.exp(logit - softplus)
        logit = logit - (logit - discount * softplus - target) / (1 - discount * saddle)
    mean = -rates * np.expm1(-discount * softplus) / discount
    scaled_customers = customers * np.exp(-softplus)
    variance = mean - scaled_customers / (1 - discount * saddle)

    # Next-order correction to the mean; tends to 1 when one table has nearly all customers.
    correction = (1 - discount) * saddle / (2 * (1 - discount * saddle) ** 2)
    mean += (scaled_customers * correction + saddle) / (scaled_customers + 1)
    samples = rng.normal(mean, np.sqrt(np.maximum(variance, 0)))
    return np.clip(np.rint(samples), 1, customers)


def _factorize_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs as two arrays, and each input pair's index into them."""
    n_low_bits = int(low.max()).bit_length()
    n_position_bits = len(low).bit_length()
    pairs = high << n_low_bits | low
    if int(pairs.max()).bit_length() + n_position_bits < 64:
        order = np.sort(pairs << n_position_bits | np.arange(len(low))) & (
            2**n_position_bits - 1
        )
    else:
        order = np.argsort(pairs)
    offsets = run_offsets(pairs.take(order))
    inverse = np.empty(len(low), np.int64)
    unique_indices = order.take(offsets[:-1])
    inverse[order] = owners(np.diff(offsets))
    return high.take(unique_indices), low.take(unique_indices), inverse


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, groups, values.astype(np.int64, copy=False))
    return sums
