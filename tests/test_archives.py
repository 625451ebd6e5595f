"""Star archives: layer descriptors, core-extension join, geometry, conversion."""

from __future__ import annotations

import io
import os
import struct
import tempfile
import zipfile

from tidepool.functions.geometry import hex_wkb_bbox_value, wkt_to_wkb_value

META = """<archive xmlns="http://rs.tdwg.org/dwc/text/">
  <core encoding="UTF-8" fieldsTerminatedBy="\\t" fieldsEnclosedBy="" ignoreHeaderLines="1">
    <files><location>occurrence.txt</location></files><id index="0"/></core>
  <extension encoding="UTF-8" fieldsTerminatedBy="\\t" fieldsEnclosedBy="" ignoreHeaderLines="1">
    <files><location>mof.txt</location></files><coreid index="0"/></extension>
</archive>"""


def _archive(folder: str) -> str:
    # Made-up archive: three occurrences, one with a footprint, one without extension rows.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("meta.xml", META)
        zf.writestr("occurrence.txt", "id\tdecimalLongitude\tdecimalLatitude\tfootprintWKT\n"
                    "o1\t10.5\t60.25\t\no2\t11\t61\tPOLYGON ((1 2, 3 2, 3 5, 1 2))\no3\t12\t62\t\n")
        zf.writestr("mof.txt", "coreid\tmeasurementType\tmeasurementValue\no1\tlength\t3\no1\tweight\t4\n"
                    "o2\tlength\t5\n")
    path = os.path.join(folder, "ds.zip")
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())
    return path


def _zipped(core, extension=None, separator="\\t", quote="", cut=None):
    meta = META.replace('"\\t"', f'"{separator}"').replace('fieldsEnclosedBy=""', f'fieldsEnclosedBy="{quote}"')
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("meta.xml", meta)
        archive.writestr("occurrence.txt", core)
        if extension is not None:
            archive.writestr("mof.txt", extension)
    return buffer.getvalue()[:cut]


def test_wkt_reader():
    assert wkt_to_wkb_value("POINT (1 2)") == struct.pack("<BIdd", 1, 1, 1.0, 2.0)
    mp = wkt_to_wkb_value("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 7, 5 5)))")
    assert hex_wkb_bbox_value(mp.hex()) == [0.0, 0.0, 6.0, 7.0]
    assert wkt_to_wkb_value("CIRCLE (1 2)") is None
    assert wkt_to_wkb_value("POLYGON ((1 x))") is None
