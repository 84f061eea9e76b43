"""Products of the nightly and release builds, composed from the operators."""
