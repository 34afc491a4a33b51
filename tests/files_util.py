import glob
import os


def written(folder):
    """Lines of the part files of ``folder``, files read in name order."""
    lines = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    return lines
