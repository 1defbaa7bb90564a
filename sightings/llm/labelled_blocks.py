"""Labelled text blocks of invented pages, to train the main-text classifier.

Each page lists its blocks in order: words, share of the words in links, whether the markup marks
the block as something beside the article, whether it is in an article or main element, and the
label, 1 for the article's own text.
"""

PAGES = (
    # News article with menu, advert and footer.
    (
        (1, 1.0, 1, 0, 0), (2, 1.0, 1, 0, 0), (1, 1.0, 1, 0, 0), (9, 0.0, 1, 0, 0),
        (11, 0.0, 0, 1, 1), (85, 0.0, 0, 1, 1), (2, 0.0, 0, 1, 1), (140, 0.02, 0, 1, 1), (1, 0.0, 0, 1, 1),
        (12, 0.1, 1, 0, 0),
    ),
    # Article with share buttons, a related box and reader comments inside the article element.
    (
        (3, 1.0, 1, 0, 0), (8, 0.0, 0, 1, 1), (4, 1.0, 1, 1, 0), (60, 0.05, 0, 1, 1), (7, 1.0, 1, 1, 0),
        (33, 0.0, 0, 1, 1), (4, 0.0, 0, 1, 1), (2, 0.0, 1, 1, 0), (45, 0.0, 1, 1, 0), (18, 0.0, 1, 1, 0),
    ),
    # Plain page without an article element: long paragraphs between link lists.
    (
        (1, 1.0, 0, 0, 0), (1, 1.0, 0, 0, 0), (2, 1.0, 0, 0, 0), (6, 0.0, 0, 0, 1), (70, 0.0, 0, 0, 1),
        (52, 0.1, 0, 0, 1), (5, 0.0, 0, 0, 1), (90, 0.0, 0, 0, 1), (3, 0.0, 0, 0, 0), (2, 1.0, 0, 0, 0), (2, 1.0, 0, 0, 0),
    ),
    # Old table layout: article text has no marks, menus and the copyright line neither.
    (
        (2, 1.0, 0, 0, 0), (3, 1.0, 0, 0, 0), (120, 0.03, 0, 0, 1), (64, 0.0, 0, 0, 1), (22, 0.0, 0, 0, 1),
        (5, 0.0, 0, 0, 0), (1, 1.0, 0, 0, 0),
    ),
    # Pages of plain paragraphs that end with the text.
    ((1, 1.0, 0, 0, 0), (80, 0.0, 0, 0, 1), (40, 0.0, 0, 0, 1)),
    ((65, 0.0, 0, 0, 1),),
    # Cookie notice, sign-up form and a long legal footer around a short article.
    (
        (38, 0.1, 1, 0, 0), (2, 0.0, 1, 0, 0), (5, 0.0, 0, 1, 1), (16, 0.0, 0, 1, 1), (3, 0.0, 0, 1, 1),
        (14, 0.0, 1, 0, 0), (95, 0.05, 1, 0, 0),
    ),
    # Reference article whose sentences and list items are mostly links.
    (
        (4, 1.0, 1, 0, 0), (2, 0.0, 0, 1, 1), (40, 0.5, 0, 1, 1), (3, 1.0, 0, 1, 1), (6, 0.8, 0, 1, 1), (25, 0.3, 0, 1, 1),
        (30, 0.9, 1, 0, 0),
    ),
    # Start page: nothing but links and teasers.
    (
        (2, 1.0, 1, 0, 0), (5, 1.0, 0, 0, 0), (6, 1.0, 0, 0, 0), (7, 1.0, 0, 0, 0), (4, 1.0, 0, 0, 0), (6, 0.0, 1, 0, 0),
    ),
    # Article with a short title before a linked byline, a heading before a list of links, and a short
    # last paragraph before the footer's links.
    (
        (2, 1.0, 1, 0, 0), (4, 0.0, 0, 1, 1), (2, 1.0, 0, 1, 1), (60, 0.0, 0, 1, 1), (2, 0.0, 0, 1, 1), (3, 1.0, 0, 1, 1),
        (4, 1.0, 0, 1, 1), (45, 0.0, 0, 1, 1), (5, 0.0, 0, 1, 1), (2, 1.0, 1, 0, 0), (3, 1.0, 1, 0, 0),
    ),
    # Menus, share links and boxes of text right after long paragraphs.
    (
        (50, 0.0, 0, 1, 1), (3, 1.0, 1, 1, 0), (70, 0.0, 0, 1, 1), (2, 1.0, 1, 1, 0), (4, 1.0, 1, 1, 0), (38, 0.0, 0, 1, 1),
        (5, 1.0, 1, 0, 0), (1, 1.0, 1, 0, 0), (40, 0.0, 1, 0, 0), (3, 0.0, 1, 0, 0),
    ),
    # Long paragraphs with short ones and headings between them; the article's short end is the page's,
    # or unmarked links follow it.
    (
        (110, 0.0, 0, 1, 1), (1, 0.0, 0, 1, 1), (1, 1.0, 0, 1, 1), (130, 0.0, 0, 1, 1), (3, 0.0, 0, 1, 1), (1, 0.0, 0, 1, 1),
        (95, 0.0, 0, 1, 1), (2, 0.0, 0, 1, 1),
    ),
    (
        (3, 0.0, 0, 1, 1), (100, 0.0, 0, 1, 1), (4, 0.0, 0, 1, 1), (1, 0.0, 0, 1, 1), (2, 1.0, 0, 0, 0), (4, 1.0, 0, 0, 0),
    ),
    # The same without marks or an article element.
    ((3, 1.0, 0, 0, 0), (75, 0.0, 0, 0, 1), (48, 0.0, 0, 0, 1), (2, 1.0, 0, 0, 0), (3, 1.0, 0, 0, 0)),
    # Headings and short paragraphs without marks, also last before the links; a long line of links.
    (
        (35, 1.0, 0, 0, 0), (3, 0.0, 0, 0, 1), (55, 0.0, 0, 0, 1), (2, 0.0, 0, 0, 1), (42, 0.0, 0, 0, 1), (9, 0.0, 0, 0, 1),
        (12, 0.0, 0, 0, 1), (1, 0.0, 0, 0, 1), (66, 0.0, 0, 0, 1), (8, 0.0, 0, 0, 1), (2, 1.0, 0, 0, 0), (40, 1.0, 0, 0, 0),
    ),
    ((2, 1.0, 0, 0, 0), (10, 0.0, 0, 0, 1), (3, 1.0, 0, 0, 0), (30, 1.0, 0, 0, 0)),
    ((4, 0.0, 0, 0, 1), (6, 0.0, 0, 0, 1), (9, 0.0, 0, 0, 1), (5, 0.0, 0, 0, 1)),
)
