"""Synthetic test data and reference implementations of logic shared by several operators."""

import random
from collections import Counter

from tests.support import create_df

DOCUMENTS = "doc_id long, text string"

# Synthetic texts covering edge cases of the pre-tokenization regex.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b   c \t\n d\n\ne  ",
    "it's they're I'LL 'tis !'s 's''s\n's we'd've 'l",
    "x<|endoftext|>y <|endoftext|> <|endoftext|><|endoftext|>'s <|endoftext",
    "|> 12 345.6½ ٣ x1y2",
    "naïve café au lait 　 漢字かな é 👩‍👩‍👧 \x00\x1c\x85",
    "a" * 700 + " " + "=" * 333 + "ab" * 200,
]


def make_vocabulary(size: int, seed: int = 0) -> list[str]:
    """Generate ``size`` distinct synthetic words."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgklmnprstvz" for v in "aeioué"]
    words = {
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(3 * size)
    }
    return rng.sample(sorted(words), size)


def sample_words(rng: random.Random, words: list[str], n_words: int) -> list[str]:
    """Sample words from a Zipf-like distribution to mimic natural language."""
    return rng.choices(words, [1 / (rank + 3) for rank in range(len(words))], k=n_words)


def replace_random_words(
    rng: random.Random, words: list[str], n_changes: int
) -> list[str]:
    """Return a copy of ``words`` with new words at ``n_changes`` random positions."""
    modified_words = list(words)
    for position in rng.sample(range(len(words)), n_changes):
        modified_words[position] = f"new{rng.getrandbits(40)}"
    return modified_words


def documents(spark, rows, *extra_cols: str):
    """Create a three-partition DataFrame of ids and texts.

    Each extra column holds its own name and is used to test column name collisions.
    """
    schema = ", ".join([DOCUMENTS, *(f"{name} string" for name in extra_cols)])
    return create_df(spark, schema, *((*row, *extra_cols) for row in rows)).repartition(
        3
    )


def brute_force_components(ids: list, has_edge) -> Counter:
    """Compute connected components by calling ``has_edge`` on every pair of row indices.

    Return a Counter with one (id, degree, smallest id in the component) tuple per row.
    """
    nodes = range(len(ids))
    neighbours = [[b for b in nodes if a != b and has_edge(a, b)] for a in nodes]
    component_by_node = {}
    for start in nodes:
        if start not in component_by_node:
            component_by_node[start] = members = [start]
            for member in members:
                for neighbour in neighbours[member]:
                    if neighbour not in component_by_node:
                        component_by_node[neighbour] = members
                        members.append(neighbour)

    def get_component_id(node):
        return min(
            (ids[m] for m in component_by_node[node] if ids[m] is not None),
            default=None,
        )

    return Counter(
        (ids[node], len(neighbours[node]), get_component_id(node)) for node in nodes
    )
