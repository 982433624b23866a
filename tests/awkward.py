"""Edge-case tables and raw input lines. All rows, including the malformed lines, are synthetic."""

from tests.support import at, number_lines

MAX_LONG = 2**63 - 1

MOVIES = [
    (1, "Blue Lamp", 1995, ["Action", "Comedy"]),
    (2, '"Long Road, The "', 1994, ["Action", "Action", None]),
    (3, None, 9999, ["Drama", "Widescreen"]),
    (4, "", 2016, ["Drama", "Western", "drama", "Drama "]),
    (5, "Never Rated", 2001, ["Comedy"]),
    (6, " back\\slash\xa0Ünï  BLUE\tlamp ", 2017, None),
    (7, "Only Nulls", 2002, ["Western"]),
    (8, "Wrong Clock", 2003, ["War"]),
    (9, "Thirds", 2004, []),
    (10, "Thirds", 2005, [None]),
    (11, "Cancels Out", 2006, ["Horror"]),
    (12, "Ten Ratings", 2007, ["Crime"]),
    (-MAX_LONG, "Eleven Fours", 2008, ["Crime", "Action"]),
    (MAX_LONG - 1, "Acclaimed", 2009, ["Crime", "Western"]),
    (MAX_LONG, "Acclaimed Too", 2018, ["Western"]),
]

RATINGS = [
    (1, 1, 4.0, at(2018, 9, 26, 7, 59, 9)),
    (2, 1, 5.0, at(2017, 12, 31, 23, 59, 59)),
    (3, 1, 3.0, at(2016, 1, 1)),
    (3, 1, 3.0, at(2016, 1, 1)),
    (3, 1, 1.0, at(2016, 1, 1)),
    (1, 2, 3.0, at(2018, 9, 26, 7, 59, 10)),
    (2, 2, 4.0, at(2018, 9, 16, 23, 59, 59)),
    (3, 2, 9.0, at(2018, 9, 15)),
    (4, 2, 2.0, None),
    (1, 3, 5.0, at(2015)),
    (1, 4, 0.0, at(2018, 9, 1)),
    (2, 4, -1.0, at(2018, 9, 1)),
    (3, 4, 3.25, at(1969, 12, 31, 23, 59, 59)),
    (1, 6, 2.5, at(2021)),
    (2, 6, 0.5, at(2014)),
    (5, 7, None, at(2012)),
    (6, 7, None, None),
    (1, 8, 4.0, at(2019, 1, 1)),
    (2, 8, 4.5, at(2019, 12, 31, 23)),
    *[(user, movie, 1.0, at(2016)) for user in range(7) for movie in (9, 10)],
    (1, 11, 4.0, at(2018)),
    (2, 11, 4.0, at(2020)),
    *[(user, 12, 5.0, at(2018)) for user in range(10)],
    *[(user, -MAX_LONG, 4.0, at(2018, 8, 1 + user)) for user in range(11)],
    *[
        (user, MAX_LONG - 1, 4.0 + user % 3 / 2, at(2018 - user % 2))
        for user in range(60)
    ],
    *[(MAX_LONG - user, MAX_LONG, 4.5, at(2018)) for user in range(12)],
    (1, 99, 5.0, at(2018)),
]

GENOME = [
    (10, 1, "space", 0.9),
    (10, 2, "Space", 0.6),
    (10, 2, "space", 0.6),
    (10, 3, "space", 0.5),
    (10, 7, "A name on a movie without weight", 0.9),
    (20, 12, "heist", 0.7),
    (20, -MAX_LONG, "heist", 0.8),
    (20, MAX_LONG, "heist", 1.5),
    (20, 99, "heist", 0.9),
    (21, 12, "heist", 0.7),
    (21, MAX_LONG - 1, "heist", 0.8),
    (21, MAX_LONG, "heist", 0.3),
    (21, MAX_LONG, "heist", 0.95),
    (30, 1, "Émigré", 0.8),
    (30, 3, "Émigré", 0.9),
    (40, 1, "alone", 0.99),
    (50, 9, "equal", 0.9),
    (50, 10, "equal", 0.9),
    (50, 10, "equal", 0.9),
    (60, 1, "nowhere", None),
    (60, 2, "nowhere", -0.1),
    (60, 4, "nowhere", 0.45),
    (70, 8, "undated", 0.9),
    (1099, 12, "excluded", 0.9),
    (1099, MAX_LONG, "excluded", 0.9),
    (MAX_LONG, 6, "\U0001f3ac", 0.9),
    (-MAX_LONG, 6, "\uff5e", 0.9),
]

USER_TAGS = [
    ("space", 1, 1, at(2010)),
    ("space", 1, 1, at(2010)),
    ("SPACE", 1, 2, at(2010, 12, 31, 23, 59, 59)),
    ("space ", 1, 2, at(2011, 1, 1)),
    ("space", 2, 3, None),
    ("ÉMIGRé", 2, 1, at(1969, 12, 31, 23, 59, 59)),
    ("émigré", 2, 1, at(1970, 1, 1)),
    ("nowhere", 2, 1, at(2021)),
    ("heist", 3, MAX_LONG, at(2018)),
    ("heist", 3, 99, at(2018)),
    (None, 3, 1, at(2015)),
]

TRACKS = [
    (1, 10, 5, 2, 1, at(2018, 9, 12, 7, 59, 9)),
    (2, 10, 5, 2, 1, at(2018, 9, 12, 7, 59, 10)),
    (3, None, None, None, None, at(2018, 9, 20)),
    (4, 3_000_000_000, 0, None, 2**40, at(2020)),
    (5, 7, 0, 0, 0, None),
    (6, -5, 0, 0, 0, at(2018, 9, 1)),
    (7, 100, 0, 0, 0, at(1601)),
]

RATING_LINES = number_lines(
    "user,movie,rating,epoch",
    "1,1,4.5,1537948749",
    "2,1,1.0,1400000000",
    "3,1,0.5,1451606400",
    "4,2,.5,1",
    "5,7,2,1339718400,web,",
    "+7,009,1.,1466000000",
    "7,9,1.,1466000000",
    "8,5,\t-7.5E-1 , +1500000000\x01",
    f"{MAX_LONG},{-MAX_LONG - 1},9.0,9999999999",
    "user,movie,rating,epoch",
    "",
    "1;10;4;1500000000",
    "1,15,3.0",
    "1,15,3.0,",
    " 1,10,4,1500000000",
    "1,10 ,4,1500000000",
    "1\u2028,10,4,1500000000",
    "١,10,4,1500000000",
    f"{MAX_LONG + 1},10,4,1500000000",
    "1,10.0,4,1500000000",
    '1,10,"4",1500000000',
    "1,10,NaN,1500000000",
    "1,10,4d,1500000000",
    "1,10,1e999,1500000000",
    "1,10,.,1500000000",
    "1,10,\xa04,1500000000",
    "1,10,4,15000000000",
    "1,10,4,1500000000.5",
    "1,10,4,0",
    "1,10,4,-5",
)

TAG_LINES = number_lines(
    "1,1,header,1",
    "1,1,header,1",
    "1,10,Funny,1500000000",
    "1,10,Funny,1500000000",
    "1,10,1980s,0",
    "1,10,old,-9999999999,extra",
    "1,10,dark  comedy,1500000000",
    "1,10, Sci-Fi ,1500000000",
    '1,10,"slow,long",1500000000',
    '1,10,"unbalanced,1500000000',
    '1,10,fine,1500000000,"',
    "1,10,a\U0001f3acb,1500000000",
    "1,10,!!!,1500000000",
    "1,10,end\u0085,1500000000",
    "1,10,,1500000000",
    "1,10,funny,",
    "x,10,funny,1500000000",
)

MOVIE_LINES = number_lines(
    "movie,title,genres",
    "1,Blue Lamp (1995),Comedy|Drama",
    ' 2\t,"Long Road, The (1994)",Drama',
    "23,No Year,(no genres listed)",
    "24,Twice (1984) (2001),War",
    "25,Series (2007-2010),|Drama||War ||",
    "26,(1999),Drama",
    "27, (1999),Drama",
    '28,"(1999)",Drama',
    "3,No Genres (2000),,",
    "29,Empty Genres (2000),,extra",
    "30,Only Pipes (0000),||",
    "31",
    '32,"The ""Odd"", One (2011)","Comedy,Drama"',
    '33,"Unbalanced (2011),Drama',
    '34,"",Drama',
    "35,Nested ((1999)2000) (١٩٩٩),Drama",
    "x,Word For Id,Drama",
    "movie,title,genres",
    "1,Blue Lamp Restored,Action",
    "1,(2000),Action",
    "9,Thirds (2004),Drama",
)

DICTIONARY_LINES = number_lines(
    "9,header",
    "1, space\t",
    "2,old",
    "2,new",
    "2,",
    "3,red, green",
    "4,",
    "5, ",
    "6,,x",
    '7,"quoted, name"',
    " 8,padded id",
    "9,header",
    "",
)

GENOME_LINES = number_lines(
    "movie,tag,relevance",
    "1,1,0.75",
    "1,1,0.75",
    "9,1, 7.5e-1 ,extra",
    "1,+02,-3",
    "1,5,1",
    "1,9,0.6",
    "1,4,0.75",
    "1,99,0.75",
    "1,1,",
    "1,1,Infinity",
    "1, 1,0.5",
    "movie,tag,relevance",
)

# Raw lines are stored in reverse, since only their line numbers define their order.
TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "genome": GENOME,
    "user_tags": USER_TAGS,
    "tracks": TRACKS,
    "rating_lines": RATING_LINES[::-1],
    "tag_lines": TAG_LINES[::-1],
    "movie_lines": MOVIE_LINES[::-1],
    "genome_lines": GENOME_LINES[::-1],
    "dictionary_lines": DICTIONARY_LINES[::-1],
}
