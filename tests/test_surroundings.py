"""Surroundings of points, the stored surface model and land-cover patches, on points placed by hand."""

import random
from terrasift.operators import components, patches

POINTS = "xyz array<double>, Classification int"


def surface_rows(df):
    return {(r.cell_x, r.cell_y): tuple(r)[2:] for r in df.collect()}


def flood(cover):
    """{first cell: (class, cells)} of the patches of {cell: class}, by plain flood fill."""
    left, found = dict(cover), {}
    for start in sorted(cover):
        if start in left:
            code, cells, waiting = left.pop(start), 1, [start]
            while waiting:
                x, y = waiting.pop()
                for side in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                    if left.get(side) == code:
                        del left[side]
                        cells += 1
                        waiting.append(side)
            found[start] = (code, cells)
    return found


def test_patches_equal_a_flood_fill_over_small_blocks(spark):
    pick = random.Random(5)
    cover = {(x, y): pick.choice((2, 2, 5)) for x in range(-15, 15) for y in range(-12, 12) if pick.random() < 0.95}
    cover |= {(40 + i, 0): 9 for i in range(60)} | {(99, i): 9 for i in range(40)} | {(i, 39): 9 for i in range(60, 99)}  # one long bend
    cells = spark.createDataFrame([(x, y, code, 2) for (x, y), code in cover.items()], "cell_x bigint, cell_y bigint, land_cover int, points bigint")
    got = patches.patches(patches.cell_patches(cells, block=7)).collect()
    assert {(r.cell_x, r.cell_y): (r.land_cover, r.cells) for r in got} == flood(cover)
    assert all(r.points == 2 * r.cells for r in got)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (None, 7)]
    got = {r.node: r.root for r in components.connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(20, 60))}
