"""The fifteen peril profiles an exposure extract is cut into.

A profile says which working-table rows it takes, which peril's terms it
reads, the prefix and policy type of the vendor file, how it labels the line
of business and which extra location columns it carries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from exposure_engine.functions.text import in_caribbean, in_us, is_no, is_yes, norm, norm_equals, trimmed_in

@dataclass(frozen=True)
class Profile:
    name: str
    territory: str  # "US", "CB" or "ANY"
    terms: str  # working-table term family: EQ, FF, HU, TH or Flood
    prefix: str  # vendor file column prefix: EQ, FR, TO, WS or FL
    policy_type: int
    bucket: str  # reporting bucket column written to USERDEF1
    lob: str  # "business_unit", "bucket", "territory_unit" or "constant"
    construction: str = "ConstCode_EQ"
    # Further columns of the location file and where they come from; without a source they are 0, which means unknown.
    extra_location: tuple[tuple[str, str | None], ...] = ()
    flood_kind: str | None = None  # None, "commercial", "excess", "other"
    drop_account_columns: tuple[str, ...] = field(default=())
    wildfire_suppression: bool = False
    # For lob "bucket": (SQL LIKE pattern of the reporting bucket, line of business); the first match wins.
    lob_patterns: tuple[tuple[str, str], ...] = ()

    @property
    def is_flood(self) -> bool:
        return self.flood_kind is not None

    def row_filter(self) -> Column:
        """Rows of the working table this profile extracts."""
        n = self.name
        if n in ("USEQ",):
            return in_us() & is_yes("EQModeled")
        if n in ("USFF", "USWF"):
            return in_us() & is_yes("FFModeled")
        if n == "USOW":
            return in_us() & is_yes("THModeled")
        if n in ("USHU_Full", "USIF_Full"):
            return in_us() & is_yes("HUModeled") & is_yes("Flood_Flag_Total")
        if n == "USHU_Leak":
            # Hurricane-modelled and flagged as other than full flood; without a flag a row is in neither file.
            return in_us() & is_yes("HUModeled") & F.col("Flood_Flag_Total").isNotNull() & ~is_yes("Flood_Flag_Total")
        if n in ("CBEQ", "CBHU"):
            cover = "EarthquakeCoverage" if n == "CBEQ" else "HurricaneCoverage"
            bucket = F.col(self.bucket)
            return (
                in_caribbean()
                & is_yes(cover)
                & F.coalesce(bucket != F.lit("NULL"), F.lit(False))
                & F.coalesce(norm("Main_BU") != F.lit("clay"), F.lit(False))
            )
        if self.flood_kind == "commercial":
            return trimmed_in("ProductType", ("FB",))
        if self.flood_kind == "excess":
            return trimmed_in("ProductType", ("EF", "EG"))
        if self.flood_kind == "other":
            return is_yes("OTHER_FLOOD_IND")
        raise ValueError(f"no row filter for profile {n}")

    def lob_name(self) -> Column:
        if self.lob == "business_unit":
            bu = F.col("BusinessUnit")
            return F.when(bu == "Lend", "Lend").when(bu == "Prop", "Prop").otherwise("LOB")
        if self.lob == "bucket":
            return F.coalesce(*[F.when(F.col(self.bucket).ilike(pattern), label) for pattern, label in self.lob_patterns], F.lit("LOB"))
        if self.lob == "territory_unit":
            return (
                F.when(in_caribbean(), F.lit("FLD Other CB"))
                .when(norm_equals("Main_BU", "clay"), F.lit("FLD Other Clay"))
                .otherwise(F.lit("FLD Other"))
            )
        return F.lit("FLD Comm" if self.flood_kind == "commercial" else "FLD Excess")


_ROOF = (
    ("RESISTOPEN", None), ("ROOFAGE", "RoofAge_Code"), ("ROOFANCH", None), ("ROOFSYS", "RoofCovering_Code"), ("CLADRATE", None), ("ROOFGEOM", "RoofShape_Code"),
    ("CLADSYS", "CladCode_HU"),
)

PROFILES: dict[str, Profile] = {
    p.name: p
    for p in [
        Profile("USEQ", "US", "EQ", "EQ", 1, "EQ_Bucket", "business_unit",
                extra_location=(("CLADDING", "CladCode_EQ"),)),
        Profile("USFF", "US", "FF", "EQ", 1, "FF_Bucket", "business_unit",
                extra_location=(("CLADDING", "CladCode_EQ"), ("URMCHIMNEY", "Chimney_Code"))),
        Profile("USWF", "US", "FF", "FR", 5, "FF_Bucket", "business_unit",
                extra_location=(("WFROOFSYS", "RoofCovering_Code"), ("WFROOFGEOM", "RoofShape_Code"),
                                ("WFROOFAGE", "RoofAge_Code"), ("CLADDING", "CladCode_EQ"),
                                ("WFARCHITECT", "Skylight_Code")),
                wildfire_suppression=True),
        Profile("USOW", "US", "TH", "TO", 3, "OW_Bucket", "business_unit", construction="ConstCode_HU",
                extra_location=_ROOF + (("ARCHITECT", "Skylight_Code"),)),
        Profile("USHU_Full", "US", "HU", "WS", 2, "HU_Bucket", "bucket", construction="ConstCode_HU",
                extra_location=_ROOF,
                drop_account_columns=("POLICYUSERTXT2",)),
        Profile("USHU_Leak", "US", "HU", "WS", 2, "HU_Bucket", "bucket", construction="ConstCode_HU", extra_location=_ROOF),
        Profile("USIF_Full", "US", "HU", "FL", 4, "HU_Bucket", "bucket", construction="ConstCode_HU",
                extra_location=_ROOF,
                drop_account_columns=("POLICYUSERTXT2",)),
        Profile("CBEQ", "CB", "EQ", "EQ", 1, "EQ_Bucket", "bucket", extra_location=(("CLADDING", "CladCode_EQ"),)),
        Profile("CBHU", "CB", "HU", "WS", 2, "HU_Bucket", "bucket", construction="ConstCode_HU",
                extra_location=_ROOF),
        Profile("USFL_Commercial", "ANY", "Flood", "WS", 2, "FLD_Bucket", "constant",
                construction="ConstCode_HU", flood_kind="commercial"),
        Profile("USIF_Commercial", "ANY", "Flood", "FL", 4, "FLD_Bucket", "constant",
                construction="ConstCode_HU", flood_kind="commercial"),
        Profile("USFL_Excess", "ANY", "Flood", "WS", 2, "FLD_Bucket", "constant",
                construction="ConstCode_HU", flood_kind="excess"),
        Profile("USIF_Excess", "ANY", "Flood", "FL", 4, "FLD_Bucket", "constant",
                construction="ConstCode_HU", flood_kind="excess"),
        Profile("USFL_Other", "ANY", "Flood", "WS", 2, "FLD_Bucket", "territory_unit",
                construction="ConstCode_HU", extra_location=_ROOF, flood_kind="other"),
        Profile("USIF_Other", "ANY", "Flood", "FL", 4, "FLD_Bucket", "territory_unit",
                construction="ConstCode_HU", extra_location=_ROOF, flood_kind="other"),
    ]
}

NON_FLOOD_PROFILES = tuple(n for n, p in PROFILES.items() if not p.is_flood)


def resolve_profile_set(cycle_type: str) -> tuple[str, ...]:
    """Profiles extracted for a cycle.

    Quarterly, annual, ad-hoc and test cycles (any cycle type containing
    ``test``) extract the same fifteen profiles; the cycle type only enters the
    file names.
    """
    del cycle_type
    return tuple(PROFILES)


__all__ = ["PROFILES", "Profile", "NON_FLOOD_PROFILES", "resolve_profile_set", "is_no"]
