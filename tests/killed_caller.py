"""Labelling job on synthetic reviews that must complete even though its only request worker is killed twice."""

import os
import sys
from itertools import count
from tests.support import table


def connect():
    call_counter = count(1)
    return lambda request: os._exit(1) if next(call_counter) == 43 else "1"
