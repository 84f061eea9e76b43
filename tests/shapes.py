"""Little-endian WKB for hand-made test shapes."""

import struct


def _ring(pts):
    pts = list(pts)
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    return struct.pack("<I", len(pts)) + b"".join(struct.pack("<2d", x, y) for x, y in pts)


def polygon(shell, *holes) -> bytes:
    rings = [shell, *holes]
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(_ring(r) for r in rings)


def multipolygon(*polys) -> bytes:
    return struct.pack("<BII", 1, 6, len(polys)) + b"".join(polygon(*p) for p in polys)


def square(x, y, s=1.0):
    return [(x, y), (x + s, y), (x + s, y + s), (x, y + s)]


def rect(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h)]


EMPTY_MULTI = struct.pack("<BII", 1, 6, 0)
# A self-crossing ring (bow-tie) made up for these tests.
BOWTIE = polygon([(0, 0), (2, 2), (2, 0), (0, 2)])
TRUNCATED = polygon(square(0, 0))[:-10]
