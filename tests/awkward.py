"""Synthetic shop data with a high rate of edge cases.

Keys are drawn from small ranges to force duplicates and collisions; any nested value may be null;
strings contain unusual whitespace, quotes and line breaks; and timestamps fall exactly on the
jobs' cutoffs.
"""

import csv
import io
import json
import random
from datetime import date

from tests.shop import landed

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
