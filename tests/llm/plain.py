"""Plain Python versions of the corpus jobs, and small tables of odd documents made up for the tests."""

import hashlib
import random
import re
from collections import Counter

SPACE = r"[^\x20\x09-\x0D]+"


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def odd_documents():
    """Null, empty, very long, repeated, and awkward texts; ids repeat and may be null."""
    chance = random.Random(5)
    words = ["alpha", "beta,", "Gamma.", "déjà", "don't", "x_1", "42", "straße", "ñandú", "日本", "ok!!"]
    prose = [" ".join(chance.choice(words) for _ in range(n)) for n in (3, 40, 60, 90, 200, 3000)]
    shared = " ".join(f"w{i}" for i in range(50))
    texts = [
        None, "", "   ", "\n\n", *prose, prose[3], prose[3] + " more", "start " + shared + " end", "other\n" + shared, shared * 2,
        "la " * 300, "a  b\n c \n\n d   e\t f  ", "x" * 5000 + " " * 500 + "y\n" * 50, "\x1c!\x1c \x1c a  b　c",
        "CC-BY cc by, General PUBLIC\nlicense éall all rights reserved! cc by cc by",
        "mail a@b.co_x@c.de.x é 1.2.3.4.5.6.7.8 999.1.1.1 4111 1111 1111 1111 +1-2 +12345678 x+49 (30) 123-45 67. 7-",
        "1" * 3000 + " a.b.c@" + "x." * 1000 + "y " + "1 " * 2000 + "+1" * 90,
    ]
    rows = [(i, text) for i, text in enumerate(texts)]
    return rows + [(None, prose[2]), (3, None), (4, prose[0]), (4, prose[0])]


def repeats(texts, length):
    """Per text: number of words, number removed, and the kept words joined by a space."""
    lists = [re.findall(SPACE, text or "") for text in texts]
    seen = Counter(tuple(w[i : i + length]) for w in lists for i in range(len(w) - length + 1))
    out = []
    for w in lists:
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def luhn(number):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def personal(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    found += [("card", m) for m in cards if 16 <= len(n := re.sub("[ -]", "", m[0])) <= 19 and luhn(n)]
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    found += [("phone", m) for m in phones if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)


def phrases(text, known):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    places = [(i, label) for p, label in known.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(places)


def rule_figures(text):
    words = re.findall(SPACE, text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)
