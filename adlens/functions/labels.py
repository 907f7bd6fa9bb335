"""Human-readable labels for the coded media, client and device columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# mediatype codes: 1 long-tail media, 2 video media, 3 independent media; others "other".
MEDIA_LABELS = {1: "长尾媒体", 2: "视频媒体", 3: "独立媒体"}
MEDIA_OTHER = "其他"
# client codes: operating system of the device.
CLIENT_LABELS = {1: "android", 2: "ios", 3: "wp"}
CLIENT_OTHER = "other"
# devicetype codes: 1 phone, 2 tablet.
DEVICE_LABELS = {1: "手机", 2: "平板"}
DEVICE_OTHER = "other"


def _decode(c: Column | str, labels: dict[int, str], other: str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for code, label in labels.items():
        out = F.when(c == code, label) if out is None else out.when(c == code, label)
    return out.otherwise(other)


def media_label(c: Column | str = "mediatype") -> Column:
    """Label of a media type code."""
    return _decode(c, MEDIA_LABELS, MEDIA_OTHER)


def client_label(c: Column | str = "client") -> Column:
    """Label of a client operating system code."""
    return _decode(c, CLIENT_LABELS, CLIENT_OTHER)


def device_label(c: Column | str = "devicetype") -> Column:
    """Label of a device type code."""
    return _decode(c, DEVICE_LABELS, DEVICE_OTHER)
