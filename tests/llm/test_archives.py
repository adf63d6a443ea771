"""Converted archives keep every record, also those without a number or under a repeated one."""

from tripstack.llm.arc_convert import convert_archives, read_archives, revisited_numbers


def _arc_file(records):
    """A made-up ARC file of version 1."""
    about = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n\n"
    parts = [b"filedesc://made-up.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(about), about]
    for number, payload in records:
        line = b"" if number is None else b"X-Number: %d\r\n" % number
        block = b"HTTP/1.1 200 OK\r\n" + line + b"\r\n" + payload
        parts.append(b"\nhttp://a.example/ 192.0.2.1 20240101000000 text/html %d\n" % len(block) + block)
    return b"".join(parts)


def test_records_without_or_with_repeated_numbers(spark, scratch):
    x, y = b"x" * 200, b"y" * 150
    content = _arc_file([(None, x), (3, x), (3, x), (3, y), (2, y), (7, x), (8, b"short"), (9, b"short")])
    archives = spark.createDataFrame([(bytearray(content),), (None,)], "content binary")
    files = convert_archives(archives, f"{scratch}/archives", "X-Number")
    records = read_archives(files, f"{scratch}/archives", "X-Number")
    found = revisited_numbers(records, f"{scratch}/archives").collect()
    assert sorted((r.id, r.refers_to) for r in found if r.refers_to) == [(3, 2), (7, 3)]
    assert sorted((r.id or 0, r.payload_bytes, r.record_type) for r in found) == [
        (0, 200, "response"),
        (2, 150, "response"),
        (3, 150, "revisit"),
        (3, 200, "response"),
        (3, 200, "response"),
        (7, 200, "revisit"),
        (8, 5, "response"),
        (9, 5, "response"),
    ]
