import io
import zipfile

from matchbook.shipping import _package_zip


def test_package_zip_holds_the_modules():
    names = set(zipfile.ZipFile(io.BytesIO(_package_zip())).namelist())
    assert "matchbook/__init__.py" in names
    assert "matchbook/functions/phonetics.py" in names
    assert "matchbook/operators/duplicates.py" in names
    assert not any("__pycache__" in n for n in names)
