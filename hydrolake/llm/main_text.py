"""The main text of web pages, by a graphical model over the tree of their elements.

Each block element is main text or not. Its tag, its names, its amount of text and its share of links speak for one or the
other, and so does what its parent is. Messages pass from the leaves to the root and back, and give
the probability of each element given the whole page. The weights maximise the likelihood of labelled pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hydrolake.llm.html_tree import PageTree
from hydrolake.llm.labelled_pages import OTHER_PARTS, labelled_pages
from hydrolake.llm.subwords import slices

AMOUNTS = np.array([1, 20, 80, 250, 1000])
SHARES = np.array([0.01, 0.3, 0.7])
KIND_OF = {name: f"~{kind}" for kind, names in OTHER_PARTS.items() for name in names.split()}


class Forest(NamedTuple):
    """Elements of several pages in one array, and their features as pairs of element and name."""
    parents: np.ndarray
    levels: list[np.ndarray]
    feature_of: np.ndarray
    features: list[str]


class Model(NamedTuple):
    weights: dict[str, tuple[float, float]]
    links: np.ndarray  # by the parent's and the child's state


def forest(pages: list[PageTree]) -> Forest:
    sizes = np.array([len(p.parents) for p in pages])
    first = np.cumsum(sizes) - sizes
    parents = np.concatenate([np.where(np.array(p.parents) < 0, -1, np.array(p.parents) + a) for p, a in zip(pages, first)])
    depths = np.concatenate([p.depths for p in pages])
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)
    own, links = np.zeros(len(parents)), np.concatenate([np.array(p.link_chars, float) for p in pages])
    for page, start in zip(pages, first):
        for element, text in page.texts:
            own[start + element] += len(text)
    whole, whole_links = own.copy(), links.copy()
    for level in levels[:0:-1]:
        np.add.at(whole, parents[level], whole[level])
        np.add.at(whole_links, parents[level], whole_links[level])
    measures = [np.searchsorted(AMOUNTS, own, "right"), np.searchsorted(AMOUNTS, whole, "right") + 10,
                np.searchsorted(SHARES, whole_links / np.maximum(whole, 1), "right") + 20]
    named = [[*element, *{KIND_OF[name] for name in element if name in KIND_OF}] for p in pages for element in p.names]
    names = [name for element in named for name in element]
    counts = np.array([len(element) for element in named])
    numbers = np.concatenate(measures)
    return Forest(parents, levels, np.concatenate([np.repeat(np.arange(len(parents)), counts), *[np.arange(len(parents))] * 3]),
                  names + [f"={n}" for n in numbers.tolist()])


def summed(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Two columns of values, summed by place."""
    return np.stack([np.bincount(places, values[:, k], size) for k in (0, 1)], axis=1)


def messages(trees: Forest, scores: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of both states of each element, and of each pair of states of its parent and itself."""
    up, to_parent, down = scores.copy(), np.zeros_like(scores), np.zeros_like(scores)
    pairs = np.zeros((len(scores), 2, 2))
    for level in trees.levels[:0:-1]:
        joint = links + up[level][:, None, :]
        to_parent[level] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
        np.add.at(up, trees.parents[level], to_parent[level])
    for level in trees.levels[1:]:
        above = trees.parents[level]
        joint = (up[above] + down[above] - to_parent[level])[:, :, None] + links
        down[level] = np.logaddexp(joint[:, 0], joint[:, 1])
        pairs[level] = joint + up[level][:, None, :]
    belief = up + down
    whole = np.logaddexp(belief[:, 0], belief[:, 1])[:, None]
    return np.exp(belief - whole), np.exp(pairs - whole[:, :, None])


def learn(pages: list[str], steps: int = 400, rate: float = 0.3, decay: float = 1e-4) -> Model:
    """The model under which the labels of these pages (see `labelled_pages`) are likeliest, by gradient ascent."""
    trees = [PageTree(page) for page in pages]
    grown = forest(trees)
    labels = []
    for tree in trees:
        own = []
        for parent, mark in zip(tree.parents, tree.marks):
            own.append(int(mark) if mark is not None else own[parent] if parent >= 0 else 0)
        labels += own
    truth = np.eye(2)[labels]
    inner = np.flatnonzero(grown.parents >= 0)
    true_pairs = np.einsum("ni,nj->ij", truth[grown.parents[inner]], truth[inner])
    known = {name: i for i, name in enumerate(sorted(set(grown.features)))}
    feature = np.array([known[name] for name in grown.features])
    weights, links = np.zeros((len(known), 2)), np.zeros((2, 2))
    moments = [np.zeros_like(weights), np.zeros_like(links)]
    for _ in range(steps):
        scores = summed(grown.feature_of, weights[feature], len(labels))
        states, pairs = messages(grown, scores, links)
        slopes = summed(feature, (truth - states)[grown.feature_of], len(known))
        for value, slope, moment in zip((weights, links), (slopes, true_pairs - pairs[inner].sum(axis=0)), moments):
            slope = slope / len(pages) - decay * value
            moment += slope ** 2
            value += rate * slope / np.sqrt(moment + 1e-12)
    return Model({name: tuple(weights[i].tolist()) for name, i in known.items()}, links)


def main_blocks(pages: list[PageTree], model: Model) -> list[list[str]]:
    """The texts of each page that are more probably main text than not, in order."""
    grown = forest(pages)
    weights = np.array([model.weights.get(name, (0.0, 0.0)) for name in grown.features])
    scores = summed(grown.feature_of, weights, len(grown.parents))
    main = messages(grown, scores, model.links)[0][:, 1] >= 0.5
    found, start = [], 0
    for page in pages:
        found.append([text for element, text in page.texts if main[start + element]])
        start += len(page.parents)
    return found


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """`pages` (html and any others) with the column `text`, the main text with one line for each block.

    Character references are decoded, and white space within a block is one space. Menus, headers, footers, sidebars,
    notices, adverts, forms and comments go, and so do scripts and styles. A null, empty or textless page has an empty text. The column
    html is dropped, and an own column `text` is replaced. `labelled` are pages to learn from, `labelled_pages()` if left out.
    """
    model = learn(labelled or labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 4 << 20):
            blocks = main_blocks([PageTree(html) for html in batch.column("html").to_pylist()], model)
            text = pa.array(["\n".join(own) for own in blocks], pa.string())
            yield batch.drop_columns(["html"]).append_column("text", text)

    pages = pages.drop("text")
    schema = T.StructType([f for f in pages.schema if f.name != "html"] + [T.StructField("text", T.StringType())])
    return pages.mapInArrow(extract, schema)
