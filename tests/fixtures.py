"""Hand-written raw rows with their expected clean and star rows (all made up for the tests).

'·' in the text below stands for a significant space; an empty field is NULL.
The load time is 2025-01-01 00:00:00.
"""

import datetime as dt
from decimal import Decimal

AS_OF = dt.datetime(2025, 1, 1)


def _rows(text: str) -> list[list[str | None]]:
    out = []
    for line in text.strip("\n").splitlines():
        out.append([None if f == "" else f.replace("·", " ") for f in line.split(",")])
    return out


CUSTOMERS = _rows("""
1,CU001,Old,Name,S,,2024-01-01
1,CU001,·Ari·,Stone··,·m,f·,2024-03-01
1,CU001,No,Date,S,M,
2,CU002,Bo,Reed,S,,2024-01-02
3,CU003,Cy,Vale,X,Male,2024-01-03
4,CU004,Di,,,,
5,cu005·,Ed,Moss,s,M,2024-01-05
6,CU006,Flo,Park,M,F,2024-01-06
6,CU006,Fay,Park,M,F,2024-01-06
7,CU007,Gil,Ross,S,,2024-01-07
,CU999,Missing,Id,M,M,2024-01-09
""")

PRODUCTS = _rows("""
10,BK-RD-R100,Racer v1,100.00,R·,2022-01-01,2021-05-05
11,BK-RD-R100,Racer v2,120.50,r,2023-01-01,
12,BK-RD-R100,Racer v3,130,R,2024-03-01 10:30:00,2024-12-31
20,AC-HL-H200,Helmet,,S,2023-06-01,
30,ZZ-ZZ-T300,Tourer,5,T,2023-06-01,
40,·BK-MT-M400,Climber,7,M,2021-01-01,
50,AC-HL,Stub,-1,Q,,
""")

SALES = _rows("""
SO1,R100,1,20240105,20240112,20240117,200,2,100
SO1,H200,1,20240105,20240112,20240117,,3,10
SO2,R100,2,0,2024011,202401170,-5,2,50
SO3,T300,3,-2024011,,20240229,99,2,40
SO4,H200,4,20240201,20240208,20240213,7,2,
SO5,h200,5,20240201,20240208,20240213,100,2,-30
SO6,R100,6,20240201,20240208,20240213,50,5,0
SO7,M400,99,20240201,20240208,20240213,50,0,
SO8,R100,7,20240201,20240208,20240213,-7,2,
SO9,R100,,20240201,20240101,20240213,40,,10
""")

DEMOGRAPHICS = _rows("""
NASCU001,1980-05-05,Male
nasCU002,2025-01-02,·female
CU003,2025-01-01,
CU005,,F
·NASCU007,1990-01-01,m
""")

LOCATIONS = _rows("""
CU-001,·DE
CU-002,usa
C-U-003,US·
CU-005,··
CU-006,·France
CU-007,
""")

CATEGORIES = _rows("""
BK_RD,Bikes,Road,Yes
BK_MT,Bikes,Mountain,Yes
AC_HL,Accessories,Helmets·,No
CL_GL,Clothing,Gloves,
""")

CLEAN_CUSTOMERS = _rows("""
1,CU001,Ari,Stone,Married,Female,2024-03-01
2,CU002,Bo,Reed,Single,n/a,2024-01-02
3,CU003,Cy,Vale,n/a,n/a,2024-01-03
4,CU004,Di,,n/a,n/a,
5,cu005·,Ed,Moss,Single,Male,2024-01-05
6,CU006,Fay,Park,Married,Female,2024-01-06
7,CU007,Gil,Ross,Single,n/a,2024-01-07
""")

CLEAN_PRODUCTS = _rows("""
10,BK_RD,R100,Racer v1,100.00,Road,2022-01-01 00:00:00,2022-12-31 00:00:00
11,BK_RD,R100,Racer v2,120.50,Road,2023-01-01 00:00:00,2024-02-29 10:30:00
12,BK_RD,R100,Racer v3,130.00,Road,2024-03-01 10:30:00,
20,AC_HL,H200,Helmet,0.00,Other Sales,2023-06-01 00:00:00,
30,ZZ_ZZ,T300,Tourer,5.00,Touring,2023-06-01 00:00:00,
40,BK_MT,-M400,Climber,7.00,Mountain,2021-01-01 00:00:00,
50,AC_HL,<empty>,Stub,-1.00,n/a,,
""")

CLEAN_SALES = _rows("""
SO1,R100,1,2024-01-05,2024-01-12,2024-01-17,200,2,100
SO1,H200,1,2024-01-05,2024-01-12,2024-01-17,30,3,10
SO2,R100,2,,,,100,2,50
SO3,T300,3,,,2024-02-29,80,2,40
SO4,H200,4,2024-02-01,2024-02-08,2024-02-13,7,2,3
SO5,h200,5,2024-02-01,2024-02-08,2024-02-13,60,2,50
SO6,R100,6,2024-02-01,2024-02-08,2024-02-13,0,5,10
SO7,M400,99,2024-02-01,2024-02-08,2024-02-13,50,0,
SO8,R100,7,2024-02-01,2024-02-08,2024-02-13,,2,-3
SO9,R100,,2024-02-01,2024-01-01,2024-02-13,40,,10
""")

CLEAN_DEMOGRAPHICS = _rows("""
CU001,1980-05-05,Male
CU002,,Female
CU003,2025-01-01,N/A
CU005,,Female
·NASCU007,1990-01-01,Male
""")

CLEAN_LOCATIONS = _rows("""
CU001,Germany
CU002,United States
CU003,United States
CU005,n/a
CU006,·France
CU007,n/a
""")

DIM_CUSTOMERS = _rows("""
1,1,CU001,Ari,Stone,Germany,Married,Female,1980-05-05,2024-03-01
2,2,CU002,Bo,Reed,United States,Single,Female,,2024-01-02
3,3,CU003,Cy,Vale,United States,n/a,N/A,2025-01-01,2024-01-03
4,4,CU004,Di,,,n/a,n/a,,
5,5,cu005·,Ed,Moss,n/a,Single,Male,,2024-01-05
6,6,CU006,Fay,Park,·France,Married,Female,,2024-01-06
7,7,CU007,Gil,Ross,n/a,Single,n/a,,2024-01-07
""")

DIM_PRODUCTS = _rows("""
1,50,<empty>,Stub,AC_HL,Accessories,Helmets·,No,-1.00,n/a,
2,40,-M400,Climber,BK_MT,Bikes,Mountain,Yes,7.00,Mountain,2021-01-01 00:00:00
3,20,H200,Helmet,AC_HL,Accessories,Helmets·,No,0.00,Other Sales,2023-06-01 00:00:00
4,30,T300,Tourer,ZZ_ZZ,,,,5.00,Touring,2023-06-01 00:00:00
5,12,R100,Racer v3,BK_RD,Bikes,Road,Yes,130.00,Road,2024-03-01 10:30:00
""")

FACT_SALES = _rows("""
SO1,5,1,2024-01-05,2024-01-12,2024-01-17,200,2,100
SO1,3,1,2024-01-05,2024-01-12,2024-01-17,30,3,10
SO2,5,2,,,,100,2,50
SO3,4,3,,,2024-02-29,80,2,40
SO4,3,4,2024-02-01,2024-02-08,2024-02-13,7,2,3
SO5,3,5,2024-02-01,2024-02-08,2024-02-13,60,2,50
SO6,5,6,2024-02-01,2024-02-08,2024-02-13,0,5,10
SO7,,,2024-02-01,2024-02-08,2024-02-13,50,0,
SO8,5,7,2024-02-01,2024-02-08,2024-02-13,,2,-3
SO9,5,,2024-02-01,2024-01-01,2024-02-13,40,,10
""")


def typed(rows, ddl_types: list[str]):
    """Convert text fields to Python values of the given Spark type names."""
    out = []
    for row in rows:
        values = []
        for v, t in zip(row, ddl_types):
            if v == "<empty>":
                values.append("")
            elif v is None:
                values.append(None)
            elif t == "int" or t == "bigint":
                values.append(int(v))
            elif t.startswith("decimal"):
                values.append(Decimal(v).quantize(Decimal("0.01")))
            elif t == "date":
                values.append(dt.date.fromisoformat(v))
            elif t == "timestamp_ntz":
                values.append(dt.datetime.fromisoformat(v))
            else:
                values.append(v)
        out.append(tuple(values))
    return out
