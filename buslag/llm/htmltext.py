"""Main text of web pages by a conditional random field over their text blocks.

A page is cut into leaf blocks, the stretches of text between block-level tags.  Each
block is described by its ancestors' tags and class words and by its text; a linear-chain
model with two labels, main text and the rest, is decoded by Viterbi, so neighbours help
where a block says little about itself.

The model is fitted on a bounded number of labelled pages.  Pages that name their article
in the markup label themselves.  To keep the model from relying on that one tag, the same
prose is also set in other layouts, with headers, menus, sidebars, notices, adverts,
forms, comments and footers whose labels are known because they were put there.

Null or empty html gives an empty text.  Repeated rows are extracted each; an empty table
gives an empty result.  Character references are decoded, white space inside a block
becomes one space, and main blocks are joined in page order by line breaks.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.llm.tokenfiles import text_slices

LABELLED_PAGES = 150
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav
    ol optgroup option p pre section select summary table tbody td tfoot th thead title tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("head template noscript select datalist object svg iframe textarea".split())
# A start tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
SCOPES = frozenset("ul ol dl table body".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r"\bdata-part=(\w+)")
_WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")


def blocks(html: str) -> Iterator[tuple[str, list, float]]:
    """Text, ancestors (tag and attributes, outermost first) and share of linked text of every visible block."""
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, hidden, at = 0, 0, 0

    def take():
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        found = (text, [s for s in stack if s[0] in BLOCK_TAGS], linked / len(text)) if text else None
        parts.clear()
        linked = 0
        return found

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            parts.append(text)
            if any(tag == "a" for tag, _ in stack):
                linked += len(text.strip())

    def leave(depth: int) -> None:
        nonlocal hidden
        hidden -= sum(tag in HIDDEN_TAGS for tag, _ in stack[depth:])
        del stack[depth:]

    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag, block = token[3].lower(), token[3].lower() in BLOCK_TAGS
        if tag == "br":
            add(" ")
        if block and (found := take()):
            yield found
        if token[2]:
            open_at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if open_at is not None:
                leave(open_at)
            continue
        if block:
            # A paragraph, and inline tags left open in it, end where the next block begins.
            paragraph = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] in BLOCK_TAGS), None)
            if paragraph is not None and stack[paragraph][0] == "p":
                leave(paragraph)
        for k in range(len(stack) - 1, -1, -1) if tag in ENDS else ():
            if stack[k][0] in SCOPES:
                break
            if stack[k][0] in ENDS[tag]:
                leave(k)
                break
        if tag not in VOID_TAGS:
            stack.append((tag, token[4]))
            hidden += tag in HIDDEN_TAGS
    add(html[at:])
    if found := take():
        yield found


_names_of: dict[tuple[str, str], list[str]] = {}


def _element_features(element: tuple[str, str]) -> list[str]:
    """The tag and the words of its class, id and role."""
    if element not in _names_of:
        if len(_names_of) > 50_000:
            _names_of.clear()
        named = " ".join("".join(m) for m in _NAMES.findall(element[1]))
        _names_of[element] = [f"in {element[0]}", *{f"named {w.lower()}" for w in _WORD.findall(named)}]
    return _names_of[element]


def features(block: tuple[str, list, float]) -> set[str]:
    text, path, linked = block
    found = {"any", f"tag {path[-1][0]}" if path else "no tag", f"length {min(len(text) // 20, 6)}", f"linked {round(linked * 2)}"}
    found.update(*map(_element_features, path))
    if text[-1] in ".!?":
        found.add("sentence end")
    if "©" in text:
        found.add("copyright")
    return found


class BlockModel:
    """Weights of the two labels (0 the rest, 1 main text) and of the steps between them."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps.tolist()

    def main_blocks(self, page: list[tuple]) -> list[bool]:
        """Viterbi: the most likely labels of a page's blocks."""
        (stay, enter), (leave, keep) = self.steps
        rest, main, back = 0.0, 0.0, []
        for k, block in enumerate(page):
            score = sum(self.weights.get(f, 0.0) for f in features(block))
            if k:
                back.append((rest + stay < main + leave, rest + enter < main + keep))
                rest, main = max(rest + stay, main + leave), max(rest + enter, main + keep)
            main += score
        label, labels = main > rest, []
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return [*reversed([*labels, label])] if page else []

    def text(self, html: str | None) -> str:
        page = list(blocks(html or ""))
        return "\n".join(b[0] for b, main in zip(page, self.main_blocks(page)) if main)


def fit(pages: list[list[tuple[set[str], bool]]], rounds: int = 100, shrink: float = 1e-3) -> BlockModel:
    """Maximum likelihood by Adam; the forward and backward passes run over all pages at once."""
    pages = [p for p in pages if p]
    names = sorted({f for page in pages for found, _ in page for f in found})
    place = {f: k for k, f in enumerate(names)}
    longest = max(map(len, pages), default=0)
    real = np.array([[k < len(p) for k in range(longest)] for p in pages])
    truth = np.array([[k < len(p) and p[k][1] for k in range(longest)] for p in pages], int)
    row, column = np.array([(i * longest + k, place[f]) for i, p in enumerate(pages) for k, (found, _) in enumerate(p)
                            for f in found]).T
    both = real[:, 1:]
    seen_steps = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    weights = np.zeros(len(names) + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        steps = weights[-4:].reshape(2, 2)
        score = np.zeros((*real.shape, 2))
        score[..., 1] = np.bincount(row, weights[column], real.size).reshape(real.shape)
        ahead, behind = score.copy(), np.zeros_like(score)
        for k in range(1, longest):
            ahead[:, k] += np.logaddexp.reduce(ahead[:, k - 1, :, None] + steps, axis=1)
        for k in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(steps + (score[:, k + 1] + behind[:, k + 1])[:, None, :], axis=2)
            behind[:, k] = np.where(real[:, k + 1, None], onward, 0.0)
        together = ahead + behind
        total = np.logaddexp.reduce(together, axis=2, keepdims=True)
        chance = np.exp(together - total)[..., 1]
        pair = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, 1:, :, None])
        slope = np.concatenate([np.bincount(column, ((truth - chance) * real).ravel()[row], len(names)),
                                (seen_steps - (pair * both[..., None, None]).sum(axis=(0, 1))).ravel()]) / len(pages) - shrink * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights += 0.1 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
    return BlockModel(dict(zip(names, weights[:-4].tolist())), weights[-4:].reshape(2, 2))


# Containers of main text, and of what stands around it, as web pages name them.
MAIN_PARTS = ["article", "main", "div class=content", "div id=main-content", "div class='post-body entry'", "section class=article-text",
              "div class=story", "div itemprop=articleBody"]
HEADERS = ["header", "div class=site-header", "nav", "div class='main-menu'", "ul class=navigation", "div role=navigation",
           "div class=breadcrumbs", "div class='cookie-notice'", "div id=consent class=notice", "div class=topbar", "div class=alert"]
ASIDES = ["aside", "div class=sidebar", "div class=ad", "div class='advert banner'", "div class=sponsored", "div class=promo", "form",
          "form class=newsletter", "div class=related", "div class=share", "div class=subscribe", "ins class=adsbygoogle", "div id=ads"]
FOOTERS = ["footer", "div class=footer", "section id=comments", "div class=comments", "div class='comment reply'", "ol class=commentlist",
           "div class=copyright", "div id=disqus_thread class=discussion"]


def set_in_layout(prose: list[str], pick: random.Random) -> str:
    """A page with the prose as main text; ``data-part`` marks what each part is."""
    def part(kind: str) -> str:
        n, words = pick.randint(1, 3), pick.choice(prose)[:pick.choice([12, 40, 200, 800])]
        inner = pick.choice(["<p>{0}</p>", "{0}", "<ul><li><a href=x>{0}</a></li></ul>", "<div>{0}</div>", "<label>{0}</label>",
                             "<h3>{0}</h3><p>{0}</p>", "&copy; {0}" if kind in FOOTERS else "<a href=x>{0}</a>"])
        return f"<{kind} data-part=rest>{inner.format(words) * n}</{kind.split()[0]}>"

    def some(kinds: list[str], most: int) -> list[str]:
        return [part(k) for k in pick.sample(kinds, pick.randint(0, most))]

    body = [f"<{pick.choice(['p', 'p', 'p', 'p', 'div', 'blockquote', 'h2', 'li'])}>{t}" for t in pick.sample(prose, min(len(prose), pick.randint(1, 9)))]
    for extra in some(ASIDES + FOOTERS[2:6], 2):
        body.insert(pick.randint(0, len(body)), extra)
    main = pick.choice(MAIN_PARTS)
    outer = pick.choice(["{}", "<div class=wrapper>{}</div>", "<div id=page><div class=container>{}</div></div>"])
    return "<body data-part=rest>" + outer.format("".join([
        *some(HEADERS, 4), *some(ASIDES, 2), f"<{main} data-part=main><h1>{pick.choice(prose)[:60]}</h1>", *body,
        f"</{main.split()[0]}>", *some(ASIDES, 2), *some(FOOTERS, 3)]))


def _marked(page: list[tuple]) -> list[tuple[set[str], bool]]:
    """Blocks of a page from ``set_in_layout`` with the label of their innermost marked ancestor."""
    return [(features(b), next((m[1] for _, a in reversed(b[1]) if (m := _LABEL.search(a))), "rest") == "main") for b in page]


def train(pages: DataFrame, limit: int = LABELLED_PAGES, seed: int = 5) -> BlockModel:
    """Fit on ``limit`` pages, chosen by a hash of their url and html."""
    chosen = (pages.filter(F.length("html") > 0).select("html", F.xxhash64("url", "html").alias("_h"))
              .orderBy("_h").limit(limit).select("html").collect())
    pick, labelled = random.Random(seed), []
    for row in chosen:
        page = list(blocks(row.html))
        own = [any(tag == "article" for tag, _ in b[1]) for b in page]
        if any(own):
            labelled.append([(features(b), main) for b, main in zip(page, own)])
        prose = [b[0].replace("<", "&lt;") for b, main in zip(page, own) if main or not any(own)]
        labelled += [_marked(list(blocks(set_in_layout(prose, pick)))) for _ in range(2 if prose else 0)]
    return fit(labelled) if labelled else BlockModel({}, np.zeros((2, 2)))


def extract(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; without a model, one is trained on the pages."""
    model = model or train(pages)

    def read(batches):
        for whole in batches:
            for batch in text_slices(whole, "html"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array([model.text(h) for h in batch.column("html").to_pylist()], pa.string())],
                    ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInArrow(
        read, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
    return rows.withColumn("n_chars", F.length("text").cast("long"))
