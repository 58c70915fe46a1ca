"""Multi-step jobs: the layered warehouse build, per-layer rebuilds and resumption."""
