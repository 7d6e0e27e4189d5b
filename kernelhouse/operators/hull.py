"""Per-group geometry for epsilon-kernel selection, run inside Spark tasks on NumPy arrays.

A kernel K of a point set P keeps, for every direction u, ``width(K, u) >= (1 - eps) * width(P, u)``.
It is enough that P lies inside the hull of K enlarged by ``1 / (1 - eps)`` about a point c inside it:
then ``width(P, u) <= width(K, u) / (1 - eps)`` for every u.  The selection starts from the extreme points
along a few fixed directions and, while some point lies outside the enlarged hull, adds for each facet the
point farthest beyond it (quickhull stopped early).

Points are first centred and whitened along their principal axes, dropping axes without spread; width
ratios are unchanged by such an invertible affine map, and degenerate sets (one point, collinear or
coplanar points) fall into the 0-, 1- or 2-dimensional cases.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd

_TOL = 1e-9
_CHUNK = 65_536
# Up to this many points a hull is found by testing all triples (about 20,000 planes at most).
_SMALL_HULL = 50


def whiten(points: np.ndarray) -> np.ndarray:
    """Coordinates along the principal axes that have spread, each scaled to unit variance."""
    centred = points - points.mean(axis=0)
    if len(points) < 2:
        return centred[:, :0]
    _, s, vt = np.linalg.svd(centred, full_matrices=False)
    if s.size == 0 or s[0] <= 0:
        return centred[:, :0]
    keep = s > s[0] * 1e-9
    return centred @ vt[keep].T / (s[keep] / math.sqrt(len(points)))


def _start_directions(dim: int) -> np.ndarray:
    if dim == 2:
        angles = np.arange(8) * np.pi / 4
        return np.stack([np.cos(angles), np.sin(angles)], axis=1)
    axes = [(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (1, -1, 0), (1, 0, 1), (1, 0, -1), (0, 1, 1), (0, 1, -1),
            (1, 1, 1), (1, 1, -1), (1, -1, 1), (-1, 1, 1)]
    d = np.array(axes, dtype=float)
    d = np.concatenate([d, -d])
    return d / np.linalg.norm(d, axis=1, keepdims=True)


def _hull2d(pts: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Outward unit normals and offsets of the edges of a 2-D hull (monotone chain); None if flat."""
    order = np.lexsort((pts[:, 1], pts[:, 0]))

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for i in order:
        while len(lower) >= 2 and cross(pts[lower[-2]], pts[lower[-1]], pts[i]) <= _TOL:
            lower.pop()
        lower.append(i)
    for i in order[::-1]:
        while len(upper) >= 2 and cross(pts[upper[-2]], pts[upper[-1]], pts[i]) <= _TOL:
            upper.pop()
        upper.append(i)
    ring = lower[:-1] + upper[:-1]
    if len(ring) < 3:
        return None
    a = pts[ring]
    b = pts[ring[1:] + ring[:1]]
    edge = b - a
    normals = np.stack([edge[:, 1], -edge[:, 0]], axis=1)
    normals /= np.linalg.norm(normals, axis=1, keepdims=True)
    return normals, np.einsum("ij,ij->i", normals, a)


def _cross(u, v) -> np.ndarray:
    return np.array((u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0]))


# Index triples by point count, filled in each worker as hulls are built.  A plain dict (not a cache
# decorator) so that the module can be shipped to workers by value.
_TRIPLES: dict[int, np.ndarray] = {}


def _triples(m: int) -> np.ndarray:
    if m not in _TRIPLES:
        _TRIPLES[m] = np.array(list(itertools.combinations(range(m), 3))).T
    return _TRIPLES[m]


def _supporting_planes(pts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Facets of the hull of a few non-flat 3-D points, by testing every triple's plane at once.

    A triple spans a facet when all points lie on one side of its plane; that side gives the outward normal.
    Facets with more than three points appear once per triple, which leaves the hull unchanged.
    """
    i, j, k = _triples(len(pts))
    n = np.cross(pts[j] - pts[i], pts[k] - pts[i])
    length = np.linalg.norm(n, axis=1)
    ok = length > _TOL
    n, i = n[ok] / length[ok, None], i[ok]
    off = np.einsum("ij,ij->i", n, pts[i])
    side = pts @ n.T - off
    upper = ~(side > _TOL).any(axis=0)
    lower = ~(side < -_TOL).any(axis=0)
    return np.concatenate([n[upper], -n[lower]]), np.concatenate([off[upper], -off[lower]])


def _hull3d(pts: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Outward unit normals and offsets of the facets of a 3-D hull (incremental); None if flat."""
    m = len(pts)
    if m < 4:
        return None
    i0 = int(np.argmin(pts[:, 0]))
    i1 = int(np.argmax(np.linalg.norm(pts - pts[i0], axis=1)))
    line = pts[i1] - pts[i0]
    if np.linalg.norm(line) <= _TOL:
        return None
    rel = pts - pts[i0]
    i2 = int(np.argmax(np.linalg.norm(np.cross(rel, line), axis=1)))
    normal = _cross(line, pts[i2] - pts[i0])
    if np.linalg.norm(normal) <= _TOL:
        return None
    i3 = int(np.argmax(np.abs(rel @ normal)))
    if abs(rel[i3] @ normal) / np.linalg.norm(normal) <= _TOL:
        return None
    if m <= _SMALL_HULL:
        return _supporting_planes(pts)
    inside = pts[[i0, i1, i2, i3]].mean(axis=0)

    def face(a, b, c):
        n = _cross(pts[b] - pts[a], pts[c] - pts[a])
        if n @ (pts[a] - inside) < 0:
            b, c = c, b
            n = -n
        return (a, b, c), n / math.sqrt(n @ n)

    start = [face(*tri) for tri in ((i0, i1, i2), (i0, i1, i3), (i0, i2, i3), (i1, i2, i3))]
    tris = np.array([tri for tri, _ in start])
    normals = np.array([n for _, n in start])
    offsets = np.einsum("ij,ij->i", normals, pts[tris[:, 0]])
    for p in range(m):
        seen = normals @ pts[p] - offsets > _TOL
        if p in (i0, i1, i2, i3) or not seen.any():
            continue
        # Edges of the part seen from the point, without those that two seen facets share.
        a, b = tris[seen].T.ravel(), tris[seen][:, [1, 2, 0]].T.ravel()
        rim = ~np.isin(a * m + b, b * m + a)
        a, b = a[rim], b[rim]
        n = np.cross(pts[b] - pts[a], pts[p] - pts[a])
        length = np.sqrt(np.einsum("ij,ij->i", n, n))
        a, b, n = a[length > _TOL], b[length > _TOL], n[length > _TOL] / length[length > _TOL, None]
        flip = np.einsum("ij,ij->i", n, pts[a] - inside) < 0
        n[flip] = -n[flip]
        a, b = np.where(flip, b, a), np.where(flip, a, b)
        tris = np.concatenate((tris[~seen], np.stack((a, b, np.full(len(a), p)), axis=1)))
        normals = np.concatenate((normals[~seen], n))
        offsets = np.concatenate((offsets[~seen], np.einsum("ij,ij->i", n, pts[a])))
    return normals, offsets


def _farthest_from_affine_hull(y: np.ndarray, chosen: list[int]) -> int:
    base = y[chosen[0]]
    span = y[chosen] - base
    _, s, vt = np.linalg.svd(span, full_matrices=False)
    basis = vt[s > _TOL] if s.size else vt[:0]
    rel = y - base
    resid = rel - (rel @ basis.T) @ basis if len(basis) else rel
    return int(np.argmax(np.linalg.norm(resid, axis=1)))


def kernel_indices(points: np.ndarray, eps: float, held: int = 0) -> np.ndarray:
    """Row positions of an epsilon-kernel of ``points`` (n x d, n >= 1), ascending.

    Ties between equal points go to the lowest position, so sorting rows by id first makes the result
    independent of input order.  The first ``held`` points belong to a kernel already: the result's hull covers theirs,
    so that whatever they stood for stays covered, and holds only points on its surface.
    """
    n = len(points)
    if n == 0:
        return np.zeros(0, dtype=int)
    y = whiten(np.asarray(points, dtype=float))
    dim = y.shape[1]
    if dim == 0:
        return np.array([0])
    if dim == 1:
        return np.unique([int(np.argmin(y[:, 0])), int(np.argmax(y[:, 0]))])
    chosen = sorted({int(i) for i in np.argmax(y @ _start_directions(dim).T, axis=0)} | set(range(held)))
    grow = 1.0 / (1.0 - eps)
    candidates = np.arange(n)
    hull = _hull2d if dim == 2 else _hull3d
    while True:
        facets = hull(y[chosen])
        if facets is None:
            extra = _farthest_from_affine_hull(y, chosen)
            if extra in chosen:
                return np.array(chosen)
            chosen = sorted(set(chosen) | {extra})
            continue
        normals, offsets = facets
        centre = y[chosen].mean(axis=0)
        c_proj = normals @ centre
        limits = c_proj + grow * (offsets - c_proj)
        keep, best_val, best_idx = [], np.full(len(normals), _TOL), np.full(len(normals), -1)
        for start in range(0, len(candidates), _CHUNK):
            idx = candidates[start:start + _CHUNK]
            proj = y[idx] @ normals.T
            # Points inside the plain hull of the kernel stay inside every later, larger hull.
            keep.append(idx[(proj - offsets > _TOL).any(axis=1)])
            excess = proj - limits
            col_best = np.argmax(excess, axis=0)
            col_val = excess[col_best, np.arange(len(normals))]
            better = col_val > best_val
            best_val[better] = col_val[better]
            best_idx[better] = idx[col_best[better]]
        candidates = np.concatenate(keep) if keep else candidates[:0]
        added = {int(i) for i in best_idx if i >= 0} - set(chosen)
        if not added:
            on_surface = ((y[chosen] @ normals.T - offsets) > -_TOL).any(axis=1)
            return np.array(chosen)[on_surface] if held else np.array(chosen)
        chosen = sorted(set(chosen) | added)


def _group_starts(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Positions where a new group begins in rows sorted by ``keys``."""
    change = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        change[0] = True
    for key in keys:
        v = pdf[key].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


def sorted_group_reducer(eps: float, keys: list[str], features: list[str], columns: list[str], whole: int = 0):
    """The function ``mapInPandas`` runs on partitions sorted by ``keys``: the kernel rows of each group.

    A group may continue into the next Arrow batch, so the rows of the last group of a batch are held back
    until the keys change; a task holds at most one group plus one batch.  Groups of up to ``whole`` rows are
    kept as they are.
    """
    def kernels(pdf: pd.DataFrame) -> pd.DataFrame:
        starts = _group_starts(pdf, keys)
        ends = np.append(starts[1:], len(pdf))
        feats = pdf[features].to_numpy(dtype=float)
        ids = pdf["reading_id"].to_numpy()
        sizes = ends - starts
        picked = [np.flatnonzero(np.repeat(sizes <= whole, sizes))]
        for start, end in zip(starts[sizes > whole], ends[sizes > whole]):
            order = np.argsort(ids[start:end], kind="stable") + start
            picked.append(order[kernel_indices(feats[order], eps)])
        return pdf.iloc[np.concatenate(picked)][columns]

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = int(_group_starts(pdf, keys)[-1])
            carry = pdf.iloc[last:]
            if last:
                yield kernels(pdf.iloc[:last])
        if carry is not None and len(carry):
            yield kernels(carry)
    return run
