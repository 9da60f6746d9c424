"""Simplified -> traditional characters for Taiwanese place names and addresses.

Only characters with a single traditional form are converted, so a plain
character translation is exact. ``PAIRS`` lists those whose form is certain in
addresses only (复 is always 復 in place names such as 復興區 and 光復路); all
others come from Unicode data. 后 is handled separately (后里 is a real district
name). 台 is left alone; 台 -> 臺 is a separate, explicit step.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache

from pyspark import SparkContext

# Each simplified form with its traditional form, as they occur in place names and addresses.
PAIRS = """
区區 园園 东東 兴興 湾灣 号號 丰豐 乐樂 华華 凤鳳 龙龍 长長 桥橋 阳陽 镇鎮 云雲 国國 门門 县縣 乡鄉 丽麗 义義 兰蘭 庄莊 宁寧 广廣
汉漢 罗羅 陈陳 莲蓮 宝寶 万萬 楼樓 层層 馆館 医醫 宠寵 动動 诊診 养養 货貨 爱愛 猫貓 车車 场場 业業 边邊 岛島 冈岡 岭嶺 庙廟 厂廠
线線 农農 渔漁 盐鹽 邻鄰 湿濕 复復 龟龜 莺鶯 芦蘆 树樹 乌烏 雾霧 栖棲 将將 军軍 学學 关關 归歸 头頭 弥彌 浓濃 玛瑪 贡貢 双雙 观觀
杨楊 营營 峡峽 坜壢 鸟鳥 泽澤 济濟 荣榮 权權 庆慶 胜勝 贵貴 财財 进進 远遠 达達 运運 经經 绿綠 红紅 维維 统統 绍紹 轮輪 转轉 轩軒
连連 还還 宾賓 实實 宪憲 对對 师師 帅帥 张張 强強 怀懷 总總 战戰 户戶 护護 择擇 无無 旧舊 时時 显顯 晓曉 术術 机機 来來 极極 样樣
梦夢 欢歡 气氣 沟溝 洁潔 润潤 温溫 滨濱 满滿 灯燈 灵靈 炉爐 点點 热熱 狮獅 环環 现現 电電 画畫 疗療 矿礦 礼禮 积積 稳穩 联聯 艺藝
节節 药藥 莱萊 蓝藍 记記 设設 诚誠 诗詩 贸貿 资資 赵趙 邮郵 郑鄭 银銀 铁鐵 锦錦 闽閩 间間 队隊 陆陸 顶頂 顺順 风風 马馬 鱼魚 鲁魯
个個 鸡雞 鸿鴻 鹤鶴 黄黃 齐齊
""".split()

SIMPLIFIED = "".join(pair[0] for pair in PAIRS)
TRADITIONAL = "".join(pair[1] for pair in PAIRS)


def _big5_row(char: str) -> int | None:
    """First byte of a character in the traditional character set Big5; the frequent ones come before 0xC9."""
    try:
        return char.encode("big5")[0]
    except UnicodeError:
        return None


@cache
def conversion() -> tuple[str, str]:
    """Simplified characters and, in the same places, their traditional forms.

    Holds ``PAIRS`` and every simplified character that has one common
    traditional form and is unknown to Big5, so characters that traditional text
    uses too (松, 里) stay. The forms come from the Unicode data that Spark's ICU
    library carries.
    """
    icu = SparkContext._active_spark_context._jvm.com.ibm.icu.text.Transliterator
    chars = [chr(i) for i in range(0x4E00, 0xA000)]

    def converted(direction: str) -> list[str]:
        # Each character stands in a line of its own, so no rule sees its neighbours.
        return icu.getInstance(direction).transliterate("\n".join(chars)).split("\n")

    forms = defaultdict(list)
    for traditional, simplified in zip(chars, converted("Hant-Hans")):
        if traditional != simplified:
            forms[simplified].append(traditional)
    pairs = {}
    for simplified, traditional in zip(chars, converted("Hans-Hant")):
        common = [f for f in forms[simplified] if (_big5_row(f) or 0xFF) < 0xC9] or forms[simplified]
        if traditional != simplified and len(common) == 1 and _big5_row(simplified) is None:
            pairs[simplified] = common[0]
    pairs |= {pair[0]: pair[1] for pair in PAIRS}
    return "".join(pairs), "".join(pairs.values())
