"""Plain-Python restatements of the parsing and text rules, used as test oracles.

They share no code with the library, so a test that compares the two checks
the Spark expressions against an independent reading of the rules.
"""

import re

HEADER_RE = re.compile(r"^([!-9;-~]+):")
FIELDS = [
    ("message_id", "Message-ID"), ("date", "Date"), ("from_addr", "From"), ("to_addr", "To"),
    ("subject", "Subject"), ("cc", "Cc"), ("mime_version", "Mime-Version"), ("content_type", "Content-Type"),
    ("content_transfer_encoding", "Content-Transfer-Encoding"), ("bcc", "Bcc"), ("x_from", "X-From"),
    ("x_to", "X-To"), ("x_cc", "X-cc"), ("x_bcc", "X-bcc"), ("x_folder", "X-Folder"), ("x_origin", "X-Origin"),
    ("x_filename", "X-FileName"),
]
STOP = None


def normalize(text):
    return text.replace("\r\n", "\n").replace("\r", "\n")


def split_block(text):
    lines = text.split("\n")
    for i, line in enumerate(lines):
        if line == "" and i < len(lines) - 1:
            return "\n".join(lines[:i]), "\n".join(lines[i + 1 :]).rstrip("\n"), True
    return text.rstrip("\n"), "", False


def headers(block):
    logical = []
    for line in block.split("\n"):
        if logical and line[:1] in (" ", "\t"):
            logical[-1].append(line)
        else:
            logical.append([line])
    out = []
    for parts in logical:
        m = HEADER_RE.match(parts[0])
        if not m:
            continue
        name = m.group(1)
        pieces = [parts[0][len(name) + 1 :]] + parts[1:]
        pieces = [p.strip(" \t") for p in pieces]
        value = " ".join(p for p in pieces if p)
        out.append((name, value, "\n".join(parts).strip(" \t")))
    return out


def parse(path, content):
    text = normalize(content.decode("utf-8", errors="replace"))
    block, body, _ = split_block(text)
    ok = bool(HEADER_RE.match(text))
    segs = path.split("/")
    row = {
        "path": path,
        "user_name": segs[-3] if len(segs) >= 3 else None,
        "folder": segs[-2] if len(segs) >= 2 else None,
        "file_no": segs[-1],
        "parse_ok": ok,
        "body": body if ok else "",
    }
    hs = headers(block)
    for col, name in FIELDS:
        val = None
        if ok:
            for n, v, _ in hs:
                if n.lower() == name.lower():
                    val = v
                    break
        row[col] = val
    return row


def current(rows):
    """rows: iterable of (path, modified, length, content); latest version per path."""
    best = {}
    for r in rows:
        k = (r[1], r[2], r[3])
        if r[0] not in best or k > best[r[0]][0]:
            best[r[0]] = (k, r)
    return [v[1] for v in best.values()]


def hidden(path):
    rel = path.split("/maildir/", 1)[1]
    return any(s.startswith(".") or s.startswith("_") for s in rel.split("/"))


def tokenize(text):
    return [t for t in re.split(r"[ \t\n\x0b\f\r]+", (text or "").lower()) if t]
