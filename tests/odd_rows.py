"""Small edge-case tables. All data, including the corrupt records, is synthetic."""

import bz2
import gzip
import random
from itertools import product
from pathlib import Path

from tests.support import add_rows, at
from tests.warc import BOOTSTRAP_LINK, record, response, sha1_label, sites

COUNTRIES = {
    "xa": "Île d'A",
    "xb": 'Beta, "The"',
    "xc": "Île d'A",
    "жз": "Zed",
    "xn": "None",
}

URLS = [
    None,
    "",
    "dns:a.xa",
    "http:/a.xa",
    "http://",
    "http://.../",
    "http://a.xa",
    "http://a.xa./x",
    "http://A.XA/",
    "http://a.xa:80/",
    "http://u:p@q@WWW.a.xa../",
    "http://www.www.a.xa/",
    "http://a.xa?x=1",
    "http://a.xa#b.xb",
    "http://xa/",
    "http://www./",
    "http://é.жз/ a",
    "http://192.0.2.1/",
    "http://[2001:db8::1]/",
    "http://\uffff.xc/",
    "http://\U0001f600.xc/",
]

PAGES = [
    None,
    b"",
    b"\xff\xed\xa0\x80" + BOOTSTRAP_LINK.encode() + b"\xe2\x82<body>\xf0\x9f",
    b'<link rel="stylesheet" href="caf\xe9\x85/bootstrap.css"/>',
    *(
        page.encode()
        for page in [
            "<link rel='stylesheet' href='/bootstrap-4.10/bootstrap.css?ver=3.3' />",
            '<link rel="stylesheet" href="bootstrap/4/bootstrap.min.css?ver=4.1.x"/>',
            '<link rel="stylesheet" href="a.css"/><img src="bootstrap@5.0.2/bootstrap.css"/>',
            '<link href="bootstrap.css" rel="stylesheet"/>',
            '<link rel="stylesheet" href="bootstrap.css">',
            '<link rel="stylesheet" href="x.css.map .css b.CSS"/> bootstrap.css',
            "<link rel=\"stylesheet' href=bootstrap.css/>",
            '<LINK REL=STYLESHEET\nHREF="BOOTSTRAP.CSS">',
            "<link stylesheet boot<!-- -->strap.css>",
            "<link stylesheet bootstrap.css",
            f"<!-- {BOOTSTRAP_LINK} -->",
            f"<!-- never closed $1 \\ {BOOTSTRAP_LINK}",
            f"<!-- <body> -->{BOOTSTRAP_LINK}",
            f"<body>{BOOTSTRAP_LINK}",
            f"<BODY>{BOOTSTRAP_LINK}\n{BOOTSTRAP_LINK}",
            *(
                f'<link rel="stylesheet" bootstrap.css{line_break}/>'
                for line_break in "\n\r\x85\u2028\u2029\f\v"
            ),
        ]
    ),
]

CONTENT_TYPES = [
    None,
    "",
    ";",
    "TEXT/HTML",
    "Text/Html ; x",
    "É/Ü",
    "text/plain; was=text/html",
]

EDGE_CASE_RECORDS = [
    record(b""),
    record(
        b"HTTP/1.1 200 OK\r\nno end", "Content-Type: application/http", version="1.1"
    ),
    record(
        b"a\r\n\r\nb", "warc-type:Response ", "WARC-TYPE: x", "content-type: text/html"
    ),
    record(
        b"GET / HTTP/1.1\r\n\r\n", "WARC-Target-URI:", "Content-Type: application/http"
    ),
    record(
        "é é\xa0b\fb\vb".encode() + b"\xff",
        "WARC-Type: conversion",
        "WARC-Target-URI: x://a.xc",
    ),
    record(
        b"b a c d e f g h i j k l b",
        "WARC-Type: conversion",
        "WARC-Target-URI: x://a.xa./",
    ),
    response(
        "http://é.жз/%zz",
        response("http://inner.xa/", "é"),
        content_type="Text/HTML ; x",
    ),
    response(
        "dns:a.xa#b",
        "x",
        f"WARC-Payload-Digest: {sha1_label(b'x').lower()}",
        content_type="",
    ),
    response(
        "http://a.xa/",
        "x",
        f"WARC-Block-Digest: {sha1_label(b'x')}",
        "WARC-Payload-Digest: md5:0",
    ),
    response("http://a.xa/" + "p" * 9000, "x"),
    response(
        "http://a.xa/ b",
        "x",
        content_type="a/b\r\nContent-Type: c/d\r\nPad: " + "p" * 33000,
    ),
]

MALFORMED_RECORDS = [
    b"\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\n\r\n\r\n\r\n",
    record(b"abc", version="2.0"),
    record(b"abc", "no colon"),
    record(b"abc", "Content-Length: 2"),
    record(b"abc", "Content-Length: +3"),
    record(b"abc", "Content-Length: 2147483647"),
    record(b"abc", "Content-Length: " + "9" * 30),
]

TRADE_LINES = [
    None,
    "",
    " ",
    "rune sword for 5",
    "rune sword was sold for",
    " sword was sold for 7",
    "rune sword was sold for 2000000000",
    "rune sword was sold for 2147483647 gp",
    "rune sword was sold for 2147483648",
    "Rune longsword was sold for -2147483648",
    "runestone\tSWORD\vwas\fsold\r\nfor  +5\n",
    "rune\xa0sword was sold for 5",
    "iron axe was sold for 000000000000005",
    "iron axe was sold for 5.5",
    "iron axe was sold for ５",
    "iron axe was sold for 5\x1f",
    "\uffff axe was sold for 5",
    "\U0001f600 axe was sold for 5",
]

TEXT_LINES = [
    "",
    " \t",
    "a b a",
    "RomeoJulia JuliaRomeo romeoromeo Bromeoth, JULIA: julia2",
    "Roméo JULİA",
    '"quoted" back\\slash a,b #hash \\N',
    "no\xa0break\u2003wide\vtab\fpage\x85next",
    "é e\u0301 É",
    "[Wom], wom wom's WOM ... ¿wom? ½",
    "\uffffx \U0001f600x",
]


def write_edge_case_tables(base_dir: Path) -> None:
    """Write each edge-case table to ``base_dir`` as two Parquet files."""
    tables = {
        "country_tlds": [
            {"tld": tld, "country": name} for tld, name in COUNTRIES.items()
        ],
        "warc_files": _archives(),
        "warc_sequence_pairs": _sequence_pairs(),
        "crawl_records": _crawl_records(),
        "tld_list_pages": [{"page_id": 1, "fetched_at": at(0)}],
        "city_addresses": _addresses(),
        "street_artworks": _artworks(),
        "trade_feed": _trades(),
        "corpus_lines": [
            {"file_name": f"file{i // 2 % 6}", "line_no": 99 - i, "line": line}
            for i, line in enumerate(TEXT_LINES * 2)
        ],
        "documents": [
            {"doc_id": i, "text": text, "lang": ["blank", None, "en", "EN"][i // 3]}
            for i, text in enumerate([None, *TEXT_LINES])
        ],
        "job_clicks_train": _clicks(n=400, n_ids=14, seed=1),
        "job_clicks_val": _clicks(n=200, n_ids=18, seed=2),
    }
    for name, rows in tables.items():
        add_rows(base_dir, name, rows[::2])
        add_rows(base_dir, name, rows[1::2])


def _archives() -> list[dict]:
    valid_warc = b"".join(EDGE_CASE_RECORDS)
    files = {
        "plain.warc": valid_warc + sites("xb", 0, 100),
        "a b/_odd%20name+é:.warc.gz": gzip.compress(valid_warc + sites("xa", 7, 100)),
        "members.warc.gz": b"".join(
            map(gzip.compress, [*EDGE_CASE_RECORDS, sites("xc", 9, 99)])
        ),
        "members.warc.bz2": bz2.compress(valid_warc)
        + bz2.compress(sites("xa", 3, 101)),
        "empty.warc": b"",
        "empty.warc.gz": b"",
        "nothing.warc.gz": gzip.compress(b""),
        "misnamed.warc.gz": valid_warc,
        "misnamed.warc": gzip.compress(valid_warc),
        "cut.warc": valid_warc[:-1],
        "cut.warc.gz": gzip.compress(valid_warc)[:-3],
        "trailing.warc.gz": gzip.compress(valid_warc) + bytes(4),
        "trailing.warc.bz2": bz2.compress(valid_warc) + b"junk",
    } | {
        f"broken{i}": EDGE_CASE_RECORDS[0] + malformed + valid_warc
        for i, malformed in enumerate(MALFORMED_RECORDS)
    }
    return [
        {"file_path": name, "landed_at": at(0), "content": files[name]}
        for name in files
    ]


def _sequence_pairs() -> list[dict]:
    last_record = EDGE_CASE_RECORDS[-1]
    values = [
        *EDGE_CASE_RECORDS,
        *MALFORMED_RECORDS,
        b"",
        b"",
        last_record + b"junk",
        last_record[:-1],
        last_record[1:],
    ]
    return [
        {
            "seq_file": f"_é {i % 2}",
            "record_key": i % 3 - 1,
            "record_text": value.decode(errors="replace"),
        }
        for i, value in enumerate(values)
    ]


def _crawl_records() -> list[dict]:
    choice = random.Random(0).choice
    rows = [{"url": url, "payload": choice(PAGES)} for url in URLS * 3]
    rows += [
        {"url": f"http://page{i}.xb/", "payload": page} for i, page in enumerate(PAGES)
    ]
    rows += [
        {"url": f"http://s{i % 105}.xa/", "payload": choice(PAGES)} for i in range(260)
    ]
    rows += [
        {"url": "http://t.xa/", "content_type": content_type, "payload": choice(PAGES)}
        for content_type in CONTENT_TYPES
    ]
    rows += [{"url": "http://revisited.xa/", "warc_type": "revisit"}]
    redirects = [(f"http://r{i}.xa/", f"https://r{i + 1}.xa") for i in range(20)] + [
        ("http://b.xa/", "http://B.xa/"),
        ("http://B.xa/", "http://b.xa/"),
        ("http://c/", "http://c/x"),
        ("http://d/", "/relative/e/f"),
        ("http://d/", None),
        ("http://d/", "http://"),
        ("HTTP://d/", "http://e/"),
        ("http://\uffff/", "http://\U0001f600/"),
    ]
    rows += [
        {
            "url": url,
            "redirect_to": target,
            "http_status": 302 if i == 12 else choice([301, 308]),
        }
        for i, (url, target) in enumerate(redirects)
    ]
    defaults = {"warc_type": "response", "content_type": "text/html"}
    rows = [
        defaults
        | {
            "record_id": i,
            "crawl": choice(["01", "1", "2024/06"]),
            "fetched_at": at(i % 17),
        }
        | row
        for i, row in enumerate(rows)
    ]
    return rows + rows[::7]


def _addresses() -> list[dict]:
    choice = random.Random(0).choice
    edge_case_coords = [
        None,
        "",
        "0,0",
        "-0",
        "-",
        ".",
        ",",
        ",5",
        "-,5",
        "5,",
        "+5",
        " 5",
        "1.234,5",
        "1.5",
        "12 m",
        "1,2,3",
        "1e5",
        "٣",
        "9" * 30,
        "9" * 400,
        "-155000",
    ]
    points = [(x, "463000") for x in edge_case_coords] + [("155000", None), ("x", "")]
    x_coords = [
        "154990",
        "154990,1",
        "155000",
        "155009,9",
        "155010",
        "155020",
        "155040",
    ]
    points += [
        *product(x_coords, ["463000", "463009,9", "462990"]),
        *[("155000", "463000")] * 9,
    ]
    rows = [
        {
            "x_coord": x,
            "y_coord": y,
            "wijk_oms": choice([None, "", "Oost", "oost ", 'A, "b"\nc']),
        }
        for x, y in points
    ]
    # A chain of addresses with a null quarter between two labeled endpoints, plus one isolated address.
    endpoint_quarters = {0: "\U0001f600", 12: "\uffff"}
    rows += [
        {
            "x_coord": str(160000 + 19 * i),
            "y_coord": str(463000 + 19 * i),
            "wijk_oms": endpoint_quarters.get(i),
        }
        for i in [*range(13), 20]
    ]
    streets = [None, "", " #Laan"]
    return [
        {"address_id": -i, "straat": choice(streets)} | row
        for i, row in enumerate(rows)
    ]


def _artworks() -> list[dict]:
    choice = random.Random(0).choice
    defaults = {
        "latitude": "52,15517440",
        "longitude": " 5.38720621 ",
        "bouwjaar": "1960",
    }
    years = [
        None,
        "",
        " ",
        "ca. 1960",
        "1973.0",
        " +7 ",
        "-0",
        "9999",
        "2147483648",
        "1960\t",
        "1960",
    ]
    latitudes = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "52d",
        "0x1p3",
        "1,2,3",
        "0",
        ",5",
        "5,",
        "521,552E-1",
    ]
    rows = [defaults | {"bouwjaar": year} for year in years]
    rows += [defaults | {"latitude": latitude} for latitude in latitudes]
    rows += [
        defaults | {"latitude": coord, "longitude": coord}
        for coord in ["0", "0,0", "?", "1e9", "1e9"]
    ]
    rows += [
        defaults | {"latitude": f"52,{15530 + 15 * i}", "bouwjaar": str(1990 - i)}
        for i in range(20)
    ]
    names = [None, "", "007", "Zuil", "zuil", 'Twee\r\n"regels", \\']
    return [
        {
            "artwork_id": 2**40 - i,
            "naam": choice([*names, f"Beeld {i}"]),
            "omschrijving": choice(names),
        }
        | row
        for i, row in enumerate(rows)
    ]


def _trades() -> list[dict]:
    choice = random.Random(0).choice
    rows = []
    for i, line in enumerate(TRADE_LINES * 8):
        received_seconds = choice([-7.5, -5, 0, 4.999999, 5, 10, 14, 20, 59, 60, 200])
        delay_seconds = choice([None, 0, 30, -30, 30.000001, -31, 3])
        sent_at = (
            None if delay_seconds is None else at(received_seconds - delay_seconds)
        )
        rows.append(
            {
                "line_id": i,
                "received_at": at(received_seconds),
                "sent_at": sent_at,
                "line": line,
            }
        )
    return rows + rows[::5]


def _clicks(n: int, n_ids: int, seed: int) -> list[dict]:
    choice = random.Random(seed).choice
    ids = [None, -(2**63), 2**63 - 1, 2**32 + 1, 1, *range(2, n_ids)]
    job_functions = [
        None,
        "",
        "cook",
        "Cook",
        "cook ",
        "\uffff",
        "\U0001f600",
        f"only in set {seed}",
    ]
    rows = [
        {
            "click_id": i,
            "clicked_at": at(choice([0, 1, 2])),
            "candidate_number": choice(ids),
            "vacancy_number": choice([*ids, 1, 1, 1, 1, 1, 1]),
            "function_name": choice(job_functions),
            "ecom_action": choice([None, -4, 0, 1, 2, 3, 4, 5, 6, 6, 9]),
        }
        for i in range(n)
    ]
    return rows + rows[::9]
