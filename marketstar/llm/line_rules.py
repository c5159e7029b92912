"""Line-first cleaning: each line is judged on its own, failing lines go, and a
document that loses too much of its text goes with them.

The per-document figures of the base rules (words, symbols, repeated lines and
repeated five-word windows) are counted in the same pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5

#: Signs between the entries of a menu, a breadcrumb trail or a table row.
SEPARATOR = re.compile(r"\s(?:[|»›>•·]|::|->)\s")
#: Ends of a sentence, quotation marks and brackets after them included.
SENTENCE_END = re.compile(r"[.!?:;…。！？][\"'”’»)\]]*\s*$")
#: Phrases of notices and page furniture in English, German, French and Spanish.
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|(?:we|site|page) uses? cookies|accept (?:all )?cookies"
    r"|subscribe to our|sign up for|click here|read more|share (?:this|on)|(?:follow|like|find) us on|enable javascript|back to top"
    r"|(?:©|\(c\)|copyright)\s*(?:©|\(c\)|\d{4})|powered by \w+$"
    r"|alle rechte vorbehalten|datenschutzerklärung|(?:verwende[nt]|nutz(?:en|t)) cookies|folgen sie uns|mehr erfahren$|nach oben$"
    r"|tous droits réservés|politique de confidentialité|utilis(?:ons|e) des cookies|suivez-nous|en savoir plus$|haut de page"
    r"|todos los derechos reservados|política de (?:privacidad|cookies)|utiliza(?:mos)? cookies|síguenos|leer más$|volver arriba",
    re.IGNORECASE,
)
#: Words that menus are made of, in the same languages.
MENU_WORDS = frozenset(
    "home menu about contact contacts blog news products services shop store cart checkout login logout register search help faq support "
    "careers jobs press sitemap privacy terms account next previous "
    "startseite menü über kontakt produkte leistungen warenkorb anmelden suche hilfe karriere presse impressum datenschutz agb "
    "accueil propos produits boutique panier connexion recherche aide carrières mentions légales "
    "inicio menú nosotros contacto productos servicios tienda carrito buscar ayuda empleo prensa aviso legal".split()
)
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the verdict on the document."""

    symbol_words: float = 0.3  # symbols per word from which a line is markup
    menu_separators: int = 3  # separators from which a line is a menu or table row
    shouted: float = 0.6  # share of capitals among letters, in lines of some length
    shouted_letters: int = 20
    unpunctuated_words: int = 3  # lines of so few words need an end of sentence
    menu_share: float = 0.5  # menu words among the words of a line without an end of sentence
    notice_words: int = 40  # longer lines may mention a notice in passing
    stuttered: float = 0.5  # share of words that repeat the word before
    most_lost: float = 0.4  # share of the words a document may lose

    def fails(self, line: str, words: list[bytes]) -> bool:
        n_words = len(words)
        if sum(map(line.count, SYMBOLS)) >= max(2, self.symbol_words * n_words):
            return True
        if len(SEPARATOR.findall(line)) >= self.menu_separators:
            return True
        capitals = sum(map(str.isupper, line))
        if capitals >= self.shouted_letters and capitals >= self.shouted * sum(map(str.isalpha, line)):
            return True
        if n_words > 3 and sum(map(eq, words, words[1:])) >= self.stuttered * n_words:
            return True
        if not SENTENCE_END.search(line):
            if n_words <= self.unpunctuated_words:
                return True
            # Long lines can't be menus: counting their words would only take time.
            names = WORD.findall(line.lower()) if n_words <= self.notice_words else []
            if names and sum(map(MENU_WORDS.__contains__, names)) >= self.menu_share * len(names):
                return True
        return n_words <= self.notice_words and BOILERPLATE.search(line.strip()) is not None


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that the text holds twice or more."""
    windows = list(zip(*(words[k:] for k in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for k, window in enumerate(windows):
        if seen[window] > 1:
            covered += k + WINDOW - max(k, end)
            end = k + WINDOW
    return covered


def judge_text(text: str, rules: LineRules) -> tuple:
    words = text.encode().split()
    lines = text.split("\n")
    earlier: set[str] = set()
    kept, kept_words, repeats = [], 0, 0
    for line in lines:
        own = line.encode().split()
        n = len(own)
        if n:
            repeats += line in earlier
            earlier.add(line)
            if rules.fails(line, own):
                continue
        kept.append(line)
        kept_words += n
    repeated = repeated_words(words)
    base_failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    keep = not base_failed and kept_words >= (1 - rules.most_lost) * len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    return len(words), chars, sum(map(text.count, SYMBOLS)), repeats, repeated, base_failed, keep, "\n".join(kept)


_FIELDS = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("text", pa.string()),
])


def clean_lines(docs: DataFrame, rules: LineRules | None = None) -> DataFrame:
    """One row per document: the base figures, ``base_failed``, the verdict
    ``kept`` and ``text``, the lines that passed.

    ``base_failed``: under 10 words, or over a fifth of them in repeated
    five-word windows.  ``kept`` also needs most words to be in lines that pass.
    A null text counts as empty and fails; empty lines always pass.  Repeated
    rows and null ids are judged like any other; other columns are ignored.
    """
    rules = rules or LineRules()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge_text(text or "", rules) for text in batch.column(1).to_pylist()]
            columns = zip(*rows, strict=True) if rows else [()] * (len(_FIELDS) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(_FIELDS)[1:], strict=True))], schema=_FIELDS
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, text string",
    )
