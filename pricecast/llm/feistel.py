"""A keyed permutation of any range of integers."""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

_ROUNDS = 10


@dataclass(frozen=True, repr=False)
class Permutation:
    """Maps each integer to its successor in a key-dependent ordering; ``direction=-1`` inverts the mapping.

    The ordering comes from a Feistel network with keyed BLAKE2 as its round function. Using the successor instead of
    the ciphertext prevents a value from being its own pseudonym.
    """

    key: bytes
    direction: int = 1

    def apply(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` among the valid integers below ``domain_size``. Each ``tweak`` gives an independent mapping.

        The network operates on the smallest perfect square >= ``domain_size`` and cycle-walks past invalid values.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        base_hasher = hashlib.blake2b(
            f"{tweak}:{domain_size}:".encode(), key=hashlib.blake2b(self.key).digest()
        )

        def round_function(round_number: int, half: int) -> int:
            hasher = base_hasher.copy()
            hasher.update(b"%d:%d" % (round_number, half))
            return int.from_bytes(hasher.digest())

        left, right = divmod(value, modulus)
        for round_number in range(_ROUNDS):
            left, right = right, (left + round_function(round_number, right)) % modulus
        position = left * modulus + right
        while True:
            position = (position + self.direction) % modulus**2
            left, right = divmod(position, modulus)
            for round_number in reversed(range(_ROUNDS)):
                left, right = (
                    right - round_function(round_number, left)
                ) % modulus, left
            if (result := left * modulus + right) < domain_size and is_valid(result):
                return result
