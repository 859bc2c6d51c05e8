"""Parts of a landing URL.

``site_key`` is the key the mart joins to the host dictionary. It is a plain
positional slice, not a URL parser: it keeps case, ``www.`` and any
malformation, so that a visit joins exactly when its slice equals a host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_MARK = "://"
SITE_SUFFIX = ".ru/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_key(url: Column | str) -> Column:
    """Site key of a landing URL, counted in characters.

    With ``p`` the 1-based position of the first ``://`` and ``q`` that of the
    first ``.ru/`` (each 0 when absent), the key starts at ``p + 3``. Its
    length is ``q - p`` when ``q >= p``; otherwise the slice runs to the end
    of the URL less ``p - q`` characters, and is empty when that is negative.
    For an ordinary URL this is the host including ``.ru``; a URL without a
    scheme loses its first two characters. NULL gives NULL.
    """
    u = _col(url)
    p = F.instr(u, SCHEME_MARK)
    q = F.instr(u, SITE_SUFFIX)
    length = F.when(q >= p, q - p).otherwise(
        F.greatest(F.length(u) - (p + 2) + (q - p), F.lit(0))
    )
    return u.substr(p + 3, length)


def url_host(url: Column | str) -> Column:
    """The real host of a URL: the text after the first ``://`` (or the whole
    URL without one) up to the first ``/``, ``?``, ``#`` or ``:``."""
    u = _col(url)
    p = F.instr(u, SCHEME_MARK)
    rest = F.when(p > 0, F.substr(u, p + 3)).otherwise(u)
    return F.regexp_extract(rest, r"^[^/?#:]*", 0)


def landing_path(url: Column | str) -> Column:
    """Path of a landing page: the text after the first ``.ru/`` up to the
    first ``?`` or ``#``; ``''`` when the URL holds no ``.ru/``."""
    u = _col(url)
    q = F.instr(u, SITE_SUFFIX)
    rest = F.when(q > 0, F.substr(u, q + 4)).otherwise(F.lit(""))
    return F.regexp_extract(rest, r"^[^?#]*", 0)
